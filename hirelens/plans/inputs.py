"""Shared inputs of the jobs: the raw, staged, phrase and mention tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelens.operators.dashboard import default_view_jobs
from hirelens.operators.skills import skill_mentions, taxonomy_phrases
from hirelens.operators.staging import stage_postings
from hirelens.schemas import SCRAPED_COLUMNS
from hirelens.sources.tables import read_table

RAW = "raw_job_postings"
TAXONOMY = "skill_taxonomy"
LABELS = "role_labels"
VIEWS = "dashboard_views"


def raw_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed raw records: record_id and the nine scraped columns."""
    return read_table(spark, data_dir, RAW, ["record_id", *SCRAPED_COLUMNS])


# Staged columns that skill matching reads.
SKILL_TEXT = ("title", "description_full")


def staged(spark: SparkSession, data_dir: str, keep_record_id: bool = False,
           columns=None, only: DataFrame | None = None) -> DataFrame:
    """Staged postings computed from the raw table, limited to ``columns`` and the ids ``only`` if given."""
    return stage_postings(raw_postings(spark, data_dir), keep_record_id=keep_record_id,
                          columns=columns, only=only)


def phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised taxonomy phrases."""
    return taxonomy_phrases(read_table(spark, data_dir, TAXONOMY))


def mentions(spark: SparkSession, data_dir: str, postings: DataFrame, carry=()) -> DataFrame:
    """Skill rows of ``postings``, carrying the requested posting columns."""
    return skill_mentions(postings, phrases(spark, data_dir), carry=carry)


def default_view(spark: SparkSession, data_dir: str,
                 carry=("role_family", "posted_date")) -> tuple[DataFrame, DataFrame]:
    """Jobs kept by the default dashboard view and their skill mentions."""
    jobs = default_view_jobs(staged(spark, data_dir,
                                    columns=SKILL_TEXT + ("posted_date",) + tuple(carry)))
    return jobs, mentions(spark, data_dir, jobs, carry)


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reviewed label file as stored."""
    return read_table(spark, data_dir, LABELS,
                      ["posting_id", "title", "location", "description", "role_family_label"])


def views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved dashboard views."""
    return read_table(spark, data_dir, VIEWS)
