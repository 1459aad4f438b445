"""Landing, keying, deduplication and staging of raw postings.

The one shuffle of staging is the aggregation on ``job_id``: each posting
keeps the values of its smallest ``record_id``.  It is written as
``min(struct(record_id, ...))`` so Spark combines map-side first; a posting
repeated in a third of all records is reduced to one row per input partition
before the exchange instead of landing whole in one task.  Dates and role
families are resolved after the aggregation, on survivors only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.dates import DEFAULT_SNAPSHOT, resolve_posted_date
from hirelens.functions.keys import DEFAULT_KEY_LENGTH, job_id
from hirelens.functions.roles import role_family
from hirelens.functions.text import clean_text, null_missing_markers
from hirelens.schemas import SCRAPED_COLUMNS, SCRAPED_TEXT_COLUMNS, STAGED_COLUMNS


class MissingColumnsError(ValueError):
    """A required input column is absent."""


def require_columns(df: DataFrame, columns, what: str = "input") -> None:
    """Fail before any work when ``df`` lacks one of ``columns``."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{what} lacks required columns: {', '.join(missing)}")


def _rating(c: Column) -> Column:
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def land_raw_postings(raw: DataFrame, index_column: str = "record_id") -> DataFrame:
    """Typed raw table: ``record_id`` and the nine scraped columns.

    Missing-value markers become null; other text is kept byte for byte.
    Rating NaN becomes null.  A CSV's unnamed index column (``_c0`` or
    ``Unnamed: 0``) is taken as ``record_id`` when ``index_column`` is absent.
    Exact repeats are kept.
    """
    require_columns(raw, SCRAPED_COLUMNS, "raw postings")
    if index_column not in raw.columns:
        for alt in ("_c0", "Unnamed: 0", ""):
            if alt in raw.columns:
                index_column = alt
                break
        else:
            raise MissingColumnsError("raw postings lack a record index column")
    cols = [F.col(f"`{index_column}`").cast("bigint").alias("record_id")]
    for c in SCRAPED_COLUMNS:
        if c == "Rating":
            cols.append(_rating(F.col(c).cast("double")).alias(c))
        else:
            cols.append(null_missing_markers(F.col(c).cast("string")).alias(c))
    return raw.select(*cols)


_LONG_TEXT = {"Description": "description_short", "Descriptions": "description_full"}


def cleaned_records(raw: DataFrame, key_length: int = DEFAULT_KEY_LENGTH,
                    clean_long_text: bool = True) -> DataFrame:
    """Per raw row: ``record_id``, ``job_id`` and the cleaned staged fields.

    With ``clean_long_text`` False the two description columns are passed on
    as landed, to be cleaned after deduplication (``finish_staging``), so the
    expensive pass over long texts runs once per surviving posting and after
    the shuffle rather than in the scan.
    """
    require_columns(raw, ("record_id",) + SCRAPED_COLUMNS, "raw postings")
    cleaned = {c: clean_text(F.col(c)) if clean_long_text or c not in _LONG_TEXT else F.col(c)
               for c in SCRAPED_TEXT_COLUMNS}
    key = job_id(cleaned["Title"], cleaned["Company"], cleaned["Location"],
                 cleaned["Date"], cleaned["Links"], key_length)
    return raw.select(
        F.col("record_id"),
        key.alias("job_id"),
        cleaned["Title"].alias("title"),
        cleaned["Company"].alias("company"),
        cleaned["Location"].alias("location"),
        _rating(F.col("Rating").cast("double")).alias("rating"),
        cleaned["Date"].alias("posted_date_raw"),
        cleaned["Salary"].alias("salary_raw"),
        cleaned["Links"].alias("job_link"),
        cleaned["Description"].alias("description_short"),
        cleaned["Descriptions"].alias("description_full"),
    )


def record_job_ids(raw: DataFrame, key_length: int = DEFAULT_KEY_LENGTH) -> DataFrame:
    """One row per distinct ``record_id`` with its posting key.

    Rows sharing a record_id are exact copies, so a distinct over the two
    columns is enough; it is a hash aggregate with map-side combine.
    """
    return cleaned_records(raw, key_length).select("record_id", "job_id").distinct()


_SURVIVOR_FIELDS = ("record_id", "title", "company", "location", "rating", "posted_date_raw",
                    "salary_raw", "job_link", "description_short", "description_full")


# Staged columns computed from others, and what they are computed from.
_DERIVED = {"posted_date": "posted_date_raw", "role_family": "title"}


def survivor_fields(columns=None) -> list[str]:
    """record_id plus the stored fields needed for the staged ``columns``."""
    if columns is None:
        return list(_SURVIVOR_FIELDS)
    unknown = set(columns) - set(STAGED_COLUMNS) - {"record_id"}
    if unknown:
        raise ValueError(f"not staged columns: {', '.join(sorted(unknown))}")
    needed = {_DERIVED.get(c, c) for c in columns}
    return [c for c in _SURVIVOR_FIELDS if c == "record_id" or c in needed]


def keep_first_record(records: DataFrame, fields=None) -> DataFrame:
    """One row per ``job_id``: the ``fields`` of its smallest ``record_id``.

    Works on ``cleaned_records`` output, or on already-staged rows that
    carry ``record_id`` (which makes it the merge step of an upsert).  Only
    the listed fields travel through the shuffle; record_id comes first in
    the struct, so it alone decides the minimum.
    """
    fields = list(fields or _SURVIVOR_FIELDS)
    survivor = F.min(F.struct(*[F.col(c) for c in fields])).alias("s")
    return (records.groupBy("job_id").agg(survivor)
            .select("job_id", *[F.col(f"s.{c}").alias(c) for c in fields]))


def survivors_with_texts(raw: DataFrame, fields, key_length: int = DEFAULT_KEY_LENGTH,
                         only: DataFrame | None = None) -> DataFrame:
    """``keep_first_record`` for rows with long texts: choose survivors first, then fetch their fields.

    Survivors are chosen on keys and record ids alone, in a hash aggregate. The texts of the others are dropped
    by the join on record_id, and of exact copies of a record the first one passes, so no text is sorted before
    it is shuffled.
    """
    records = cleaned_records(raw, key_length, clean_long_text=False)
    keys = records.select("job_id", "record_id")
    if only is not None:
        keys = keys.join(only, "job_id", "left_semi")
    chosen = keys.groupBy("job_id").agg(F.min("record_id").alias("record_id"))
    copies = Window.partitionBy("record_id").orderBy("record_id")
    return (records.select(*fields).join(chosen, "record_id")
            .withColumn("_copy", F.lag(F.lit(True)).over(copies)).where(F.col("_copy").isNull())
            .select("job_id", *fields))


def finish_staging(survivors: DataFrame, snapshot: dt.date = DEFAULT_SNAPSHOT,
                   keep_record_id: bool = False, clean_long_text: bool = False) -> DataFrame:
    """Add ``posted_date`` and ``role_family`` and order the staged columns.

    ``clean_long_text`` cleans the descriptions here, for survivors built
    from ``cleaned_records(..., clean_long_text=False)``.
    """
    have = set(survivors.columns)
    out = survivors
    if clean_long_text:
        for c in ("description_short", "description_full"):
            if c in have:
                out = out.withColumn(c, clean_text(F.col(c)))
    if "posted_date_raw" in have:
        out = out.withColumn("posted_date", resolve_posted_date(F.col("posted_date_raw"), snapshot))
    if "title" in have:
        out = out.withColumn("role_family", role_family(F.col("title")))
    cols = [c for c in STAGED_COLUMNS if c in out.columns]
    if keep_record_id:
        cols.append("record_id")
    return out.select(*cols)


def stage_postings(raw: DataFrame, snapshot: dt.date = DEFAULT_SNAPSHOT,
                   key_length: int = DEFAULT_KEY_LENGTH,
                   keep_record_id: bool = False, columns=None, only: DataFrame | None = None) -> DataFrame:
    """Staged postings: cleaned, keyed, dated, classified, one row per ``job_id``.

    ``keep_record_id`` adds the surviving record's id as a 13th column, which
    later upserts need to decide whether a new record replaces the survivor.
    ``columns`` limits the result to those staged columns (job_id is always
    kept); the survivor then carries only the fields they need through the
    shuffle, and the scan reads only those plus the five key fields.
    ``only`` (distinct ``job_id`` rows) stages just these postings: other
    records drop out before the shuffle.
    """
    fields = survivor_fields(columns)
    if set(fields) & set(_LONG_TEXT.values()):
        survivors = survivors_with_texts(raw, fields, key_length, only)
    else:
        records = cleaned_records(raw, key_length)
        if only is not None:
            records = records.join(only, "job_id", "left_semi")
        survivors = keep_first_record(records, fields)
    out = finish_staging(survivors, snapshot, keep_record_id, clean_long_text=True)
    if columns is None:
        return out
    keep = ["job_id"] + [c for c in STAGED_COLUMNS if c in columns and c != "job_id"]
    return out.select(*keep, *(["record_id"] if keep_record_id else []))


def merge_postings(staged_with_record: DataFrame, new_raw: DataFrame,
                   snapshot: dt.date = DEFAULT_SNAPSHOT,
                   key_length: int = DEFAULT_KEY_LENGTH) -> DataFrame:
    """Upsert newly landed raw records into staged rows that carry ``record_id``.

    New job_ids are added; a new record with a smaller record_id than the
    stored survivor replaces its values.  Because the rule is a minimum, the
    result equals a full restage and merging the same batch twice changes
    nothing.  Output keeps ``record_id`` so the result can be merged again.

    Only postings the batch touches are re-aggregated: stored rows are split
    by a semi and an anti join against the batch's keys (a broadcast when the
    batch is small), and untouched rows pass through without a shuffle of
    their own.
    """
    require_columns(staged_with_record, ("record_id",) + STAGED_COLUMNS, "staged postings")
    stored = staged_with_record.select("job_id", *_SURVIVOR_FIELDS, "posted_date", "role_family")
    incoming = cleaned_records(new_raw, key_length)
    touched = incoming.select("job_id").distinct()
    kept = stored.join(touched, "job_id", "left_anti")
    contested = (stored.join(touched, "job_id", "left_semi").select("job_id", *_SURVIVOR_FIELDS)
                 .unionByName(incoming.select("job_id", *_SURVIVOR_FIELDS)))
    merged = finish_staging(keep_first_record(contested), snapshot, keep_record_id=True)
    return kept.select(*STAGED_COLUMNS, "record_id").unionByName(merged)


def duplicate_postings(raw: DataFrame, key_length: int = DEFAULT_KEY_LENGTH) -> DataFrame:
    """Postings built from two or more distinct records.

    ``records`` counts distinct record_id, ``deliveries`` all raw rows and
    ``kept_record_id`` is the survivor.  Two hash aggregates, both combined
    map-side; only the short key columns are read from the scan.
    """
    per_record = (cleaned_records(raw, key_length)
                  .groupBy("job_id", "record_id").agg(F.count(F.lit(1)).alias("deliveries")))
    return (per_record.groupBy("job_id")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.sum("deliveries").alias("deliveries"),
                 F.min("record_id").alias("kept_record_id"))
            .where(F.col("records") >= 2)
            .select("job_id", "records", F.col("deliveries").cast("bigint"), "kept_record_id"))


def date_text_resolution(raw: DataFrame, snapshot: dt.date = DEFAULT_SNAPSHOT) -> DataFrame:
    """Each distinct cleaned date text, its resolved date and its record count."""
    require_columns(raw, ("record_id", "Date"), "raw postings")
    texts = raw.select("record_id", clean_text(F.col("Date")).alias("posted_date_raw"))
    return (texts.groupBy("posted_date_raw")
            .agg(F.count_distinct("record_id").alias("records"))
            .select("posted_date_raw",
                    resolve_posted_date(F.col("posted_date_raw"), snapshot).alias("posted_date"),
                    "records"))


def title_roles(raw: DataFrame) -> DataFrame:
    """Each distinct cleaned title with its rule-based role family."""
    require_columns(raw, ("Title",), "raw postings")
    titles = raw.select(clean_text(F.col("Title")).alias("title")).distinct()
    return titles.select("title", role_family(F.col("title")).alias("role_family"))
