"""Mergeable headline counts: any split of the postings merges to the counts of the whole."""

import pytest
from pyspark.sql import functions as F

from hirelens.operators import dashboard as dash
from hirelens.operators.skills import posting_skills, taxonomy_phrases
from hirelens.plans import dashboard

# Made-up numbers: "rare" lies beyond the first bitmap, "sql" is listed under two categories.
NUMBERED = [("python", 1, 0), ("sql", 2, 5), ("rare", 1, 40_000)]
POSTINGS = [("a", 1, ["python", "sql"]), ("b", 1, []), ("c", 2, ["rare", "sql"]), ("d", 2, None), ("e", None, ["sql"])]


@pytest.fixture(scope="module")
def parts(spark):
    postings = spark.createDataFrame(POSTINGS, "job_id string, day int, skills array<string>")
    return dash.headline_parts(postings, spark.createDataFrame(NUMBERED, "skill string, categories long, number long"), ["day"])


def test_parts_merge_to_exact_distinct_counts(parts):
    assert tuple(dash.merge_headlines(parts).first()) == (5, 8, 3)
    by_day = {r.day: (r.jobs, r.mentions, r.skills) for r in dash.merge_headlines(parts, ["day"]).collect()}
    assert by_day == {1: (2, 3, 2), 2: (2, 3, 2), None: (1, 2, 1)}
    assert tuple(dash.merge_headlines(parts.where("day > 9")).first()) == (0, 0, 0)


def test_undated_postings_count_only_where_none_has_a_date(parts):
    dated = parts.withColumnRenamed("day", "posted_date")
    assert dash.merge_headlines(dash.default_view_parts(dated)).first().jobs == 4
    assert dash.merge_headlines(dash.default_view_parts(dated.where("posted_date IS NULL"))).first().jobs == 1


def test_both_ways_of_finding_skills_keep_every_posting(spark):
    postings = spark.createDataFrame([("a", "C++ and Power BI", "sql, SQL"), ("b", "None", ""), ("c", "", "")],
                                     "job_id string, title string, description_full string")
    phrases = taxonomy_phrases(spark.createDataFrame([("x", "sql"), ("y", "SQL"), ("x", "c++"), ("x", "power bi")],
                                                     "category string, skill string"))
    for method in ("inline", "anchored"):
        got = {r.job_id: sorted(r.skills or []) for r in posting_skills(postings, phrases, method=method).collect()}
        assert got == {"a": ["c++", "power bi", "sql"], "b": [], "c": []}


def test_headline_counts_stage_the_raw_records_once(spark, small_dir):
    df = dashboard.kpis(spark, small_dir).select(F.col("jobs"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    whole = dashboard.inputs.staged(spark, small_dir, columns=("title", "description_full", "posted_date"))
    scans = lambda text: text.count("Relation [")
    assert scans(plan) <= scans(whole._jdf.queryExecution().optimizedPlan().toString()) + 1  # and the taxonomy
