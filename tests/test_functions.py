"""Column rules on small made-up inputs: cleaning, keys, dates, roles, labels.

All titles, dates and labels below are invented for the tests.
"""

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from hirelens.functions import (
    canonical_label, clean_text, job_id, resolve_posted_date, role_family, standardize_label,
)


def _one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_clean_text_collapses_unicode_whitespace(spark):
    raw = [None, "NA", " NA ", "a\tb\r\nc", " x　y ", "  ", "\x1cz\x85", "N/A", ""]
    got = _one_col(spark, raw, clean_text)
    assert got == ["", "", "NA", "a b c", "x y", "", "z", "", ""]


def test_clean_text_is_idempotent(spark):
    raw = ["a  b", "  c\td ", "e\n\nf"]
    once = spark.createDataFrame([(v,) for v in raw], "x string").select(clean_text("x").alias("x"))
    twice = once.select(clean_text("x").alias("x"))
    assert once.collect() == twice.collect()


def test_job_id_is_sha256_prefix_of_joined_fields(spark):
    df = spark.createDataFrame([("Data Engineer", "Acme", "Remote", "1 day ago", "https://x/1")],
                               "t string, c string, l string, d string, k string")
    got = df.select(job_id(F.col("t"), F.col("c"), F.col("l"), F.col("d"), F.col("k"))).first()[0]
    want = hashlib.sha256("Data Engineer|Acme|Remote|1 day ago|https://x/1".encode()).hexdigest()[:16]
    assert got == want


SNAP = dt.date(2022, 11, 20)
DATE_CASES = [
    ("Today", SNAP),
    ("PostedJust posted", SNAP),
    ("1 day ago", dt.date(2022, 11, 19)),
    ("Active 3 days ago", dt.date(2022, 11, 17)),
    ("30+ days ago", dt.date(2022, 10, 21)),
    ("30 + days ago", dt.date(2022, 10, 21)),
    ("5 days ago, updated today", SNAP),
    ("2022-11-01", dt.date(2022, 11, 1)),
    ("Nov 5, 2022", dt.date(2022, 11, 5)),
    ("November 5, 2022", dt.date(2022, 11, 5)),
    ("16-Nov-2022", dt.date(2022, 11, 16)),
    ("7/23/2022", dt.date(2022, 7, 23)),
    ("Hiring ongoing", None),
    ("5 hours ago", None),
    ("Employer active yesterday", None),
    ("99999999 days ago", None),
    ("123456789012345678901234 days ago", None),
    ("", None),
]


def test_relative_and_absolute_dates(spark):
    texts = [t for t, _ in DATE_CASES]
    got = _one_col(spark, texts, lambda c: resolve_posted_date(c, SNAP))
    assert got == [d for _, d in DATE_CASES]


ROLE_CASES = [
    ("Senior Data Engineer", "data_engineer"),
    ("Machine Learning Data Engineer", "data_engineer"),
    ("Business Analyst", "data_analyst"),
    ("Business Intelligence Data Analyst", "data_analyst"),
    ("Data Scientists", "data_scientist"),
    ("Machine Learning Manager", "ml_engineer"),
    ("Power BI Developer", "bi"),
    ("Business Intelligence Analyst", "bi"),
    ("Nairobi Sales Lead", "bi"),
    ("Account Lead - Tembi Office", "bi"),
    ("Developer, Power BI", "other"),
    ("ML Engineer", "other"),
    ("Data Science Engineer", "other"),
    ("", "other"),
]


def test_role_rules(spark):
    got = _one_col(spark, [t for t, _ in ROLE_CASES], role_family)
    assert got == [r for _, r in ROLE_CASES]


def test_label_maps(spark):
    raw = ["Data Scientist", "data_scientist", "data_engineer", "bi", None, "", " OTHER ",
           "nan", "Product Manager"]
    assert _one_col(spark, raw, standardize_label) == [
        "ml_engineer", "other", "other", "other", "other", "other", "other", "other", "pm_analytics"]
    assert _one_col(spark, raw, canonical_label) == [
        "data scientist", "ml_engineer", "data_engineer", "bi_analyst", "other", "other", "other",
        "other", "product manager"]


def test_canonical_label_is_idempotent_on_its_output(spark):
    raw = ["Data_Analyst", " bi ", "DATA_SCIENTIST", "Other", "", None, "free text"]
    df = spark.createDataFrame([(v,) for v in raw], "x string")
    once = df.select(canonical_label(F.col("x")).alias("x"))
    assert once.collect() == once.select(canonical_label(F.col("x")).alias("x")).collect()
