"""Declared schemas and column lists of the stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine columns of the scraped extract, in file order.
SCRAPED_COLUMNS = ("Title", "Company", "Location", "Rating", "Date", "Salary",
                   "Description", "Links", "Descriptions")
SCRAPED_TEXT_COLUMNS = tuple(c for c in SCRAPED_COLUMNS if c != "Rating")

RAW_POSTINGS = T.StructType(
    [T.StructField("record_id", T.LongType())]
    + [T.StructField(c, T.DoubleType() if c == "Rating" else T.StringType())
       for c in SCRAPED_COLUMNS])

# Landed raw records with their load bookkeeping, as delivered to the stream.
LANDED_POSTINGS = T.StructType(
    [T.StructField("record_id", T.LongType()),
     T.StructField("src_file", T.StringType()),
     T.StructField("loaded_at", T.TimestampType())]
    + [T.StructField(c, T.DoubleType() if c == "Rating" else T.StringType())
       for c in SCRAPED_COLUMNS])

STAGED_COLUMNS = ("job_id", "title", "company", "location", "rating", "posted_date",
                  "posted_date_raw", "salary_raw", "job_link", "description_short",
                  "description_full", "role_family")

STAGED_POSTINGS = T.StructType([
    T.StructField("job_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("posted_date", T.DateType()),
    T.StructField("posted_date_raw", T.StringType()),
    T.StructField("salary_raw", T.StringType()),
    T.StructField("job_link", T.StringType()),
    T.StructField("description_short", T.StringType()),
    T.StructField("description_full", T.StringType()),
    T.StructField("role_family", T.StringType()),
])

JOB_SKILLS = T.StructType([
    T.StructField("job_id", T.StringType()),
    T.StructField("skill", T.StringType()),
    T.StructField("category", T.StringType()),
])

SKILL_TAXONOMY = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("skill", T.StringType()),
])

LABEL_COLUMNS = ("posting_id", "title", "location", "description", "role_family_label")
LABELS = T.StructType([T.StructField(c, T.StringType()) for c in LABEL_COLUMNS])

PREDICTIONS = T.StructType([
    T.StructField("posting_id", T.StringType()),
    T.StructField("pred_role_family", T.StringType()),
    T.StructField("pred_confidence", T.DoubleType()),
])

DASHBOARD_VIEWS = T.StructType([
    T.StructField("view_id", T.LongType()),
    T.StructField("role_choice", T.StringType()),
    T.StructField("location_text", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("top_n", T.IntegerType()),
    T.StructField("trend_skill", T.StringType()),
])
