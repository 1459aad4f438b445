"""Jobs without a SQL restatement: approximate counts and the model jobs end to end."""

import pytest
from pyspark.sql import functions as F

from hirelens.operators import labels as lab
from hirelens.plans import approx, dashboard, inputs, model

from conftest import data_dir, plain_quotas


def test_approx_kpis_are_close_to_exact(spark, small_dir):
    est = approx.approx_kpis(spark, small_dir).first()
    exact = dashboard.kpis(spark, small_dir).first()
    assert est.mentions == exact.mentions
    assert abs(est.jobs_estimate - exact.jobs) <= 0.05 * exact.jobs
    assert abs(est.skills_estimate - exact.skills) <= 0.05 * exact.skills


def test_approx_top_skills_bound(spark, small_dir):
    counts = {r.skill: r.mentions for r in dashboard.skill_counts(spark, small_dir).collect()}
    total = sum(counts.values())
    nth = sorted(counts.values(), reverse=True)[min(20, len(counts)) - 1]
    got = {r.skill: r.mentions_estimate for r in approx.approx_top_skills(spark, small_dir).collect()}
    assert len(got) == min(20, len(counts))
    for skill, est in got.items():
        assert abs(est - counts[skill]) <= 0.005 * total
        assert counts[skill] >= nth - 0.01 * total
    for skill, c in counts.items():
        if c > nth + 0.01 * total:
            assert skill in got


def test_approx_companies_per_skill(spark, small_dir):
    staged = inputs.staged(spark, small_dir)
    mentions = inputs.mentions(spark, small_dir, staged, ("company",))
    exact = {r.skill: r.n for r in mentions.groupBy("skill")
             .agg(F.count_distinct("company").alias("n")).collect()}
    est = {r.skill: r.companies_estimate
           for r in approx.approx_companies_per_skill(spark, small_dir).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[s] - exact[s]) <= 0.05 * exact[s] for s in exact)


@pytest.fixture(scope="module")
def mid_dir():
    return data_dir("sf0.1")


def test_model_roundtrip_job(spark, mid_dir):
    out = model.model_roundtrip(spark, mid_dir)
    n = inputs.staged(spark, mid_dir, columns=()).count()
    assert out.count() == n and out.where(~F.col("same")).count() == 0


def test_train_job_reports_on_the_exact_test_split(spark, mid_dir):
    report = {r["class"]: r for r in model.train_role_classifier(spark, mid_dir).collect()}
    training = model.training_examples(spark, mid_dir)
    sizes = {r[lab.LABEL]: r["count"] for r in training.groupBy(lab.LABEL).count().collect()}
    quotas = plain_quotas(sizes, 0.2)
    assert report["accuracy"].support == sum(quotas.values())
    for cls, q in quotas.items():
        if q:
            assert report[cls].support == q
