"""Reports on late records and on skills gaining ground, against plain Python over small made-up rows."""

import datetime as dt

from hirelens.operators.reports import late_records, skill_momentum
from hirelens.plans import reports


def test_late_records_name_the_survivor_they_replaced(spark):
    at = [dt.datetime(2022, 11, day) for day in range(1, 6)]
    rows = [(5, "a", at[0]), (3, "a", at[1]), (3, "a", at[1]), (4, "a", at[1]), (9, "a", at[2]), (6, "a", at[3]),
            (1, "b", at[0]), (2, "b", at[1])]
    found = {tuple(r) for r in late_records(spark.createDataFrame(rows, "record_id long, job_id string, loaded_at timestamp")).collect()}
    assert found == {(3, "a", at[1], 5, at[0]), (4, "a", at[1], None, None), (6, "a", at[3], None, None)}


def test_skill_momentum_compares_two_windows(spark):
    day = lambda n: dt.date(2022, 11, 20) - dt.timedelta(days=n)
    staged = spark.createDataFrame([("a", day(0)), ("b", day(27)), ("c", day(28)), ("d", day(56)), ("e", None)], "job_id string, posted_date date")
    said = [("a", "sql", "x", day(0)), ("a", "sql", "y", day(0)), ("c", "sql", "x", day(28)), ("c", "r", "x", day(28)), ("d", "go", "x", day(56)), ("e", "go", "x", None)]
    mentions = spark.createDataFrame(said, "job_id string, skill string, category string, posted_date date")
    found = {tuple(r) for r in skill_momentum(staged, mentions).collect()}
    assert found == {("sql", 1, 1, 0.5, 1.0, -0.5), ("r", 0, 1, 0.0, 1.0, -1.0)}
    assert skill_momentum(staged.where("posted_date IS NULL"), mentions.where("posted_date IS NULL")).count() == 0


def test_both_reports_run_on_the_odd_tables(spark, odd_dir):
    assert reports.late_record_audit(spark, odd_dir).count() > 0
    assert reports.skill_momentum(spark, odd_dir).count() > 0
