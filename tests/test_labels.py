"""Labelling: exact sample and split sizes, partition independence, CSV round trip."""

import math
import time

import pytest
from pyspark.sql import functions as F

from hirelens.operators import labels as lab
from hirelens.plans import inputs, labelling
from hirelens.schemas import LABELS

from conftest import plain_quotas


def test_split_quotas_largest_remainder(spark):
    def quotas(sizes):
        classes = spark.createDataFrame(list(sizes.items()), f"{lab.LABEL} string, n long")
        got = {r[lab.LABEL]: r.quota for r in lab.split_quotas(classes, 0.2).collect()}
        assert got == plain_quotas(sizes, 0.2)
        return got

    q = quotas({"a": 10, "b": 7, "c": 3})
    assert sum(q.values()) == math.ceil(0.2 * 20) and q == {"a": 2, "b": 1, "c": 1}
    with pytest.raises(lab.SingletonClassError):
        quotas({"a": 5, "b": 1})
    assert quotas({"only": 9}) == {"only": 2}
    assert quotas({"only": 1}) == {"only": 1}
    quotas({f"made up {i}": 2 + i * i % 11 for i in range(40)})


def test_no_rows_split_into_none(spark):
    assert lab.stratified_split(spark.createDataFrame([], LABELS)).columns == [*LABELS.fieldNames(), "split"]
    assert lab.stratified_split(spark.createDataFrame([], LABELS)).isEmpty()


def _made_up_training(spark, n_per_class):
    rows = []
    for label, n in n_per_class.items():
        for i in range(n):
            rows.append((f"{label}-{i}", "t", "l", "d", label))
    rows += [rows[0], rows[0], rows[0]]  # exact repeats count as separate rows
    return spark.createDataFrame(rows, LABELS)


@pytest.mark.parametrize("buckets_log2", [1, 12])
def test_stratified_split_sizes_are_exact(spark, buckets_log2):
    training = _made_up_training(spark, {"a": 40, "b": 25, "c": 9, "d": 2})
    split = lab.stratified_split(training, 0.2, 42, buckets_log2=buckets_log2)
    total = training.count()
    assert split.count() == total
    sizes = {r[lab.LABEL]: r["count"] for r in training.groupBy(lab.LABEL).count().collect()}
    quotas = plain_quotas(sizes, 0.2)
    got = {r[lab.LABEL]: r["count"] for r in
           split.where(F.col("split") == "test").groupBy(lab.LABEL).count().collect()}
    assert got == {k: v for k, v in quotas.items() if v}


def test_stratified_split_ignores_partitioning(spark):
    training = _made_up_training(spark, {"a": 30, "b": 12})
    one = lab.stratified_split(training.coalesce(1), 0.25, 7)
    many = lab.stratified_split(training.repartition(7), 0.25, 7)
    key = ["posting_id", lab.LABEL, "split"]
    assert sorted(one.select(key).collect()) == sorted(many.select(key).collect())


def test_label_sample_is_exact_and_repeatable(spark, small_dir):
    postings = lab.fetch_postings(inputs.staged(spark, small_dir))
    n_postings = postings.count()
    a = lab.make_label_sample(postings.repartition(5), 30, 42)
    b = lab.make_label_sample(postings.coalesce(1), 30, 42)
    assert a.count() == 30 and a.select("posting_id").distinct().count() == 30
    assert sorted(a.collect()) == sorted(b.collect())
    assert lab.make_label_sample(postings, 10 ** 6, 42).count() == n_postings
    assert {r[lab.LABEL] for r in a.collect()} == {""}


def test_labelled_rows_fail_when_empty(spark):
    blank = spark.createDataFrame([("a", "t", "l", "d", "  "), ("b", "t", "l", "d", None)], LABELS)
    with pytest.raises(lab.NoLabelledRowsError):
        lab.labelled_rows(blank)


def test_training_set_fails_without_overlap(spark):
    labels = spark.createDataFrame([("nope", "t", "l", "d", "other")], LABELS)
    postings = spark.createDataFrame([("yes", "t", "l", "d")],
                                     "posting_id string, title string, location string, description string")
    with pytest.raises(lab.NoOverlapError):
        lab.training_set(labels, postings)


def test_training_set_computes_postings_once(spark):
    labels = spark.createDataFrame([("yes", "t", "l", "d", "other")], LABELS)
    # Each computation of these made-up postings gives other descriptions.
    now = F.udf(lambda: str(time.time_ns())).asNondeterministic()
    postings = spark.range(1).select(F.lit("yes").alias("posting_id"), F.lit("t").alias("title"), F.lit("l").alias("location"),
                                     now().alias("description"))
    rows = lab.training_set(labels, postings)
    assert rows.select("*").collect() == rows.select("*").collect()


def test_prepare_label_set_uses_rule_labels(spark, small_dir):
    out = labelling.prepare_label_set(spark, small_dir, n=40)
    assert out.count() == min(40, inputs.staged(spark, small_dir).count())
    assert {r[lab.LABEL] for r in out.collect()} <= {
        "data_engineer", "data_analyst", "ml_engineer", "bi_analyst", "other"}
