"""Staging properties: unique keys, the surviving record, upserts."""

import datetime as dt

from pyspark.sql import functions as F

from hirelens.operators import staging
from hirelens.plans import inputs, warehouse
from hirelens.schemas import RAW_POSTINGS, SCRAPED_COLUMNS
from hirelens.sources.tables import read_table


def _raw(spark, rows):
    return spark.createDataFrame(rows, RAW_POSTINGS)


def test_whitespace_variants_collapse_and_earliest_record_survives(spark):
    # Made-up records: 2 and 5 differ only in whitespace and salary; 7 differs in case.
    base = ("Data Engineer", "Acme", "Remote", 4.0, "1 day ago", "$1", "short", "https://x/1", "full")
    rows = [(5,) + base,
            (2, "Data  Engineer ", "Acme\t", " Remote", float("nan"), "1 day ago", "$2", "s2",
             "https://x/1", "other text"),
            (7, "DATA ENGINEER") + base[1:],
            (5,) + base]
    staged = staging.stage_postings(_raw(spark, rows), keep_record_id=True).collect()
    assert len(staged) == 2
    survivor = next(r for r in staged if r.title == "Data Engineer")
    assert survivor.record_id == 2 and survivor.salary_raw == "$2" and survivor.rating is None
    assert survivor.description_full == "other text"
    assert survivor.posted_date == dt.date(2022, 11, 19)


def test_staged_keys_are_unique_and_cleaning_is_stable(spark, odd_dir):
    staged = inputs.staged(spark, odd_dir)
    assert staged.count() == staged.select("job_id").distinct().count()
    for c in ("title", "company", "location", "description_full"):
        assert staged.where(F.col(c).isNull()).count() == 0


def test_missing_column_fails_before_work(spark, small_dir):
    raw = read_table(spark, small_dir, "raw_job_postings").drop("Links")
    try:
        staging.stage_postings(raw)
    except staging.MissingColumnsError as e:
        assert "Links" in str(e)
    else:
        raise AssertionError("expected a missing column error")


def test_merge_equals_restage_and_is_idempotent(spark, odd_dir):
    landed = read_table(spark, odd_dir, "raw_job_postings", ["record_id", "loaded_at", *SCRAPED_COLUMNS])
    before = F.col("loaded_at") < F.lit(warehouse.DEFAULT_CUTOFF)
    existing = staging.stage_postings(landed.where(before).drop("loaded_at"), keep_record_id=True)
    batch = landed.where(~before).drop("loaded_at")
    once = staging.merge_postings(existing, batch)
    twice = staging.merge_postings(once, batch)
    full = staging.stage_postings(landed.drop("loaded_at"), keep_record_id=True)
    assert sorted(once.collect()) == sorted(full.collect())
    assert sorted(twice.collect()) == sorted(once.collect())


def test_upsert_stored_table_in_place(spark, small_dir, tmp_path):
    from hirelens.sources.tables import replace_table
    landed = read_table(spark, small_dir, "raw_job_postings", ["record_id", "loaded_at", *SCRAPED_COLUMNS])
    before = F.col("loaded_at") < F.lit(warehouse.DEFAULT_CUTOFF)
    root = str(tmp_path)
    replace_table(staging.stage_postings(landed.where(before).drop("loaded_at"), keep_record_id=True),
                  root, warehouse.STAGED_TABLE)
    batch = landed.where(~before).drop("loaded_at")
    first = sorted(warehouse.upsert_staged_table(spark, root, batch).collect())
    again = sorted(warehouse.upsert_staged_table(spark, root, batch).collect())
    full = sorted(staging.stage_postings(landed.drop("loaded_at"), keep_record_id=True).collect())
    assert first == full and again == full


def test_staging_ignores_partitioning(spark, odd_dir):
    raw = read_table(spark, odd_dir, "raw_job_postings", ["record_id", *SCRAPED_COLUMNS])
    one = staging.stage_postings(raw.coalesce(1)).collect()
    many = staging.stage_postings(raw.repartition(13)).collect()
    assert sorted(one) == sorted(many)


def test_job_plans_hold_no_python_udf(spark, small_dir):
    from hirelens.plans import dashboard, labelling, reports
    jobs = [warehouse.record_job_ids, reports.company_skill_demand, reports.skill_pairs,
            dashboard.kpis, dashboard.top_skills_by_role, dashboard.view_top_skills,
            labelling.training_set, labelling.canonical_labels]
    for job in jobs:
        plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__
