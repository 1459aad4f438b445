"""Saved dashboard views against a brute-force Python filter."""

import re

from hirelens.operators import dashboard as dash
from hirelens.plans import dashboard, inputs


def _brute_force_view_jobs(staged_rows, views):
    any_dated = any(r["posted_date"] is not None for r in staged_rows)
    out = set()
    for v in views:
        text = (v["location_text"] or "").strip()
        try:
            pattern = re.compile(text, re.IGNORECASE) if text else None
        except re.error:
            continue
        for r in staged_rows:
            if v["role_choice"] != "all" and r["role_family"] != v["role_choice"]:
                continue
            if pattern is not None and not pattern.search(r["location"]):
                continue
            if any_dated:
                d = r["posted_date"]
                if d is None:
                    continue
                if v["start_date"] is not None and d < v["start_date"]:
                    continue
                if v["end_date"] is not None and d > v["end_date"]:
                    continue
            out.add((v["view_id"], r["job_id"]))
    return out


def test_view_jobs_match_brute_force(spark, small_dir):
    staged = [r.asDict() for r in inputs.staged(spark, small_dir).collect()]
    views = [r.asDict() for r in inputs.views(spark, small_dir).collect()]
    got = {(r.view_id, r.job_id) for r in dashboard.view_jobs(spark, small_dir).collect()}
    assert got == _brute_force_view_jobs(staged, views)


def test_invalid_pattern_is_reported_and_keeps_nothing(spark):
    # Made-up views: one location text is not a valid expression.
    views = [{"view_id": 1, "location_text": "+1 locationRemote"},
             {"view_id": 2, "location_text": "remote"},
             {"view_id": 3, "location_text": "  "},
             {"view_id": 4, "location_text": "(unclosed"}]
    assert sorted(dash.invalid_location_views(spark, views)) == [1, 4]


def test_view_kpis_cover_every_view(spark, small_dir):
    kpis = dashboard.view_kpis(spark, small_dir)
    assert kpis.count() == inputs.views(spark, small_dir).count()
    jobs = dashboard.view_jobs(spark, small_dir)
    counts = {r.view_id: r["count"] for r in jobs.groupBy("view_id").count().collect()}
    for r in kpis.collect():
        assert r.jobs == counts.get(r.view_id, 0)


def test_view_top_skills_respect_top_n(spark, small_dir):
    top = dashboard.view_top_skills(spark, small_dir)
    limits = {r.view_id: r.top_n for r in inputs.views(spark, small_dir).collect()}
    for r in top.groupBy("view_id").count().collect():
        assert r["count"] <= limits[r.view_id]


def test_standalone_filters_compose_like_a_view(spark, small_dir):
    staged = inputs.staged(spark, small_dir)
    import datetime as dt
    start, end = dt.date(2022, 10, 1), dt.date(2022, 11, 20)
    chained = dash.filter_dates(dash.filter_location(dash.filter_role(staged, "bi"), "TX"), start, end)
    view = [{"view_id": 1, "role_choice": "bi", "location_text": "TX", "start_date": start,
             "end_date": end}]
    assert (sorted(r.job_id for r in chained.collect())
            == sorted(r.job_id for r in dash.view_postings(staged, view).collect()))


def test_literal_location_mode_escapes_nothing(spark):
    # Made-up locations; the search text is itself an invalid pattern.
    jobs = spark.createDataFrame([("a", "+1 locationRemote"), ("b", "Remote")],
                                 "job_id string, location string")
    assert [r.job_id for r in dash.filter_location(jobs, "+1 LOCATION", literal=True).collect()] == ["a"]
