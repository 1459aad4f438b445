"""Build the warehouse: land raw postings, stage them, tag skills, store the tables.

The staged table is written once and the skill table is computed from the
stored copy, so the dedupe shuffle runs once and the skill pass starts from
a short lineage.  Each table is replaced whole; a rerun, or a restart after
a stop, writes the same rows again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.operators import staging
from hirelens.operators.skills import extract_skills as tag_skills
from hirelens.plans import inputs
from hirelens.plans.sql_common import (
    KEYED_RECORDS_CTE, MENTIONS_CTE, PHRASES_CTE, STAGED_POSTINGS_CTE, clean_sql,
    posted_date_sql, role_family_sql,
)
from hirelens.functions.text import MISSING_MARKERS
from hirelens.schemas import SCRAPED_COLUMNS, STAGED_COLUMNS
from hirelens.session import run_dir
from hirelens.sources.csv import read_raw_postings_csv
from hirelens.sources.keyed import ensure_keyed, replace_keyed_table, replace_rows, touched_parts
from hirelens.sources.tables import read_table, replace_table

STAGED_TABLE = "stg_job_postings"
SKILLS_TABLE = "job_skills"
RAW_TABLE = "raw_job_postings"

# Upserts split the landed records at this load time by default.
DEFAULT_CUTOFF = dt.datetime(2022, 11, 23, tzinfo=dt.timezone.utc)


def store_and_report(df: DataFrame, root: str, name: str) -> DataFrame:
    """Replace table ``name`` under ``root`` with ``df`` and return the stored table.

    Its row and column counts are stored beside it as table ``<name>_report``.
    """
    replace_table(df, root, name)
    stored = read_table(df.sparkSession, root, name)
    replace_table(profile(stored, name), root, f"{name}_report")
    return stored


def ingest_raw_postings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the extract as the typed raw table (missing markers as nulls) and store it.

    Fails before reading any data when a scraped column is missing.
    """
    raw = staging.land_raw_postings(read_table(spark, data_dir, inputs.RAW))
    return store_and_report(raw, out_dir or run_dir(spark, "raw"), RAW_TABLE)


def land_csv_extract(spark: SparkSession, paths: list[str], out_dir: str) -> DataFrame:
    """Land scraped CSV files (or folders of them) as the raw table under ``out_dir``.

    Every file is checked before any is read, so a missing file or column leaves the stored table as it is.
    """
    landed = staging.land_raw_postings(read_raw_postings_csv(spark, *paths))
    return store_and_report(landed, out_dir, RAW_TABLE)


def record_job_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posting key of every raw record."""
    return staging.record_job_ids(inputs.raw_postings(spark, data_dir))


def date_text_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct cleaned date text with its date and record count."""
    return staging.date_text_resolution(inputs.raw_postings(spark, data_dir))


def title_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct cleaned title with its rule-based role family."""
    return staging.title_roles(inputs.raw_postings(spark, data_dir))


def stage_postings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and store the staged postings table, one row per job_id."""
    return store_and_report(inputs.staged(spark, data_dir), out_dir or run_dir(spark, "staged"),
                            STAGED_TABLE)


def taxonomy_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct normalised (category, skill) phrases."""
    return inputs.phrases(spark, data_dir)


def extract_skills(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and store the skill table of all staged postings."""
    skills = tag_skills(inputs.staged(spark, data_dir, columns=inputs.SKILL_TEXT),
                        inputs.phrases(spark, data_dir))
    return store_and_report(skills, out_dir or run_dir(spark, "skills"), SKILLS_TABLE)


def duplicate_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings built from more than one raw record, with the survivor."""
    return staging.duplicate_postings(inputs.raw_postings(spark, data_dir))


def profile(df: DataFrame, table_name: str | None = None) -> DataFrame:
    """Row count, column count and column names of ``df`` as one row."""
    cols = [F.count(F.lit(1)).alias("row_count"),
            F.lit(len(df.columns)).cast("bigint").alias("column_count")]
    if table_name is None:
        cols.append(F.array(*[F.lit(c) for c in df.columns]).alias("column_names"))
        return df.agg(*cols)
    return df.agg(*cols).select(F.lit(table_name).alias("table_name"), "row_count",
                                "column_count")


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and column names of the staged postings.

    The count needs only the posting keys, so it runs on a key-only staging;
    the names come from the full table's schema, which costs no work.
    """
    names = inputs.staged(spark, data_dir).columns
    keys = inputs.staged(spark, data_dir, columns=())
    return keys.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", F.lit(len(names)).cast("bigint").alias("column_count"),
        F.array(*[F.lit(c) for c in names]).alias("column_names"))


def write_warehouse(spark: SparkSession, data_dir: str, warehouse_dir: str) -> DataFrame:
    """Store the raw, staged and skill tables under ``warehouse_dir``.

    Returns one row per stored table with its row and column counts, read
    from the stored files.
    """
    landed = staging.land_raw_postings(read_table(spark, data_dir, inputs.RAW))
    raw = store_and_report(landed, warehouse_dir, RAW_TABLE)
    staged = store_and_report(staging.stage_postings(raw), warehouse_dir, STAGED_TABLE)
    store_and_report(tag_skills(staged, inputs.phrases(spark, data_dir)), warehouse_dir, SKILLS_TABLE)
    parts = [profile(read_table(spark, warehouse_dir, name), name)
             for name in (RAW_TABLE, STAGED_TABLE, SKILLS_TABLE)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def build_warehouse(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Land, stage and tag postings end to end; report stored table sizes.

    ``warehouse_dir`` defaults to a fresh folder under the shared checkpoint
    folder.  The returned counts are computed eagerly, so the report does not
    depend on files that a later run might replace.
    """
    target = warehouse_dir or run_dir(spark, "warehouse")
    report = write_warehouse(spark, data_dir, target)
    return spark.createDataFrame(report.collect(), report.schema)


def merge_new_postings(spark: SparkSession, data_dir: str,
                       cutoff: dt.datetime = DEFAULT_CUTOFF, out_dir: str | None = None) -> DataFrame:
    """Store the staged table of records loaded before ``cutoff``, then upsert the rest in place.

    The result equals a full restage for any cutoff.
    """
    root = out_dir or run_dir(spark, "merge")
    landed = read_table(spark, data_dir, inputs.RAW, ["record_id", "loaded_at", *SCRAPED_COLUMNS])
    before = F.col("loaded_at") < F.lit(cutoff)
    existing = staging.stage_postings(landed.where(before).drop("loaded_at"), keep_record_id=True)
    replace_keyed_table(existing, root, STAGED_TABLE, "job_id")
    batch = landed.where(~before).drop("loaded_at")
    return upsert_staged_table(spark, root, batch).select(*STAGED_COLUMNS)


def changed_postings(spark: SparkSession, root: str, new_raw: DataFrame, name: str = STAGED_TABLE) -> DataFrame:
    """job_id of the postings that ``new_raw`` adds to a keyed staged table, or replaces by an earlier record.

    Reads keys and record ids only, and only those of the parts that the records fall into.
    """
    first = staging.record_job_ids(new_raw).groupBy("job_id").agg(F.min("record_id").alias("first")).checkpoint()
    parts = touched_parts(spark, root, name, first)
    stored = read_table(spark, root, name, ["job_id", "record_id"], parts)
    return (first.join(stored, "job_id", "left").where("record_id IS NULL OR first < record_id")
            .select("job_id").checkpoint())


def upsert_staged_table(spark: SparkSession, staged_path_root: str, new_raw: DataFrame,
                        name: str = STAGED_TABLE) -> DataFrame:
    """Merge ``new_raw`` into a stored staged table that carries ``record_id``.

    Only the parts of the table with added or replaced postings are rewritten. Re-applying the same batch
    writes nothing.
    """
    ensure_keyed(spark, staged_path_root, name, "job_id")
    changed = changed_postings(spark, staged_path_root, new_raw, name)
    replace_rows(spark, staged_path_root, name, changed,
                 staging.stage_postings(new_raw, keep_record_id=True, only=changed))
    return read_table(spark, staged_path_root, name)


# --------------------------------------------------------------- checking SQL

RECORD_JOB_IDS_SQL = f"""WITH {KEYED_RECORDS_CTE}
SELECT DISTINCT record_id, job_id FROM keyed_records"""

STAGED_POSTINGS_SQL = f"""WITH {STAGED_POSTINGS_CTE}
SELECT {', '.join(STAGED_COLUMNS)} FROM staged"""

DATE_TEXT_RESOLUTION_SQL = f"""SELECT posted_date_raw, {posted_date_sql('posted_date_raw')} AS posted_date,
       records
FROM (SELECT {clean_sql('Date')} AS posted_date_raw, count(DISTINCT record_id) AS records
      FROM raw_job_postings GROUP BY 1)"""

TITLE_ROLES_SQL = f"""SELECT title, {role_family_sql('title')} AS role_family
FROM (SELECT DISTINCT {clean_sql('Title')} AS title FROM raw_job_postings)"""

TAXONOMY_PHRASES_SQL = f"""WITH {PHRASES_CTE}
SELECT category, skill FROM phrases"""

EXTRACT_SKILLS_SQL = f"""WITH {MENTIONS_CTE}
SELECT job_id, skill, category FROM mentions"""

DUPLICATE_POSTINGS_SQL = f"""WITH {KEYED_RECORDS_CTE}
SELECT job_id, count(DISTINCT record_id) AS records, count(*) AS deliveries,
       min(record_id) AS kept_record_id
FROM keyed_records GROUP BY job_id HAVING count(DISTINCT record_id) >= 2"""

TABLE_PROFILE_SQL = f"""WITH {STAGED_POSTINGS_CTE}
SELECT count(*) AS row_count, 12 AS column_count FROM staged"""

_MARKER_LIST = ", ".join("'" + m + "'" for m in MISSING_MARKERS)

INGEST_RAW_POSTINGS_SQL = "SELECT record_id, " + ", ".join(
    "CASE WHEN isnan(Rating) THEN NULL ELSE Rating END AS Rating" if c == "Rating" else
    f"CASE WHEN {c} IN ({_MARKER_LIST}) THEN NULL ELSE {c} END AS {c}"
    for c in SCRAPED_COLUMNS) + " FROM raw_job_postings"

BUILD_WAREHOUSE_SQL = f"""WITH {MENTIONS_CTE}
SELECT 'raw_job_postings' AS table_name, (SELECT count(*) FROM raw_job_postings) AS row_count,
       10 AS column_count
UNION ALL SELECT 'stg_job_postings', (SELECT count(*) FROM staged), 12
UNION ALL SELECT 'job_skills', (SELECT count(*) FROM mentions), 3"""
