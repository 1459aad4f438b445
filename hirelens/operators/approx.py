"""Approximate distinct counts for inputs too large for exact distinct counting.

HyperLogLog++ (``approx_count_distinct``) keeps a fixed-size sketch per
group and merges sketches map-side, so a dominant group costs one sketch
per partition.  At a relative standard deviation of 1% an estimate lies
within 5% of the truth far more often than 95% of the time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_RSD = 0.01


def approx_kpis(jobs: DataFrame, mentions: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    """Estimated distinct jobs and skills; exact mention count."""
    rows = (jobs.select("job_id", F.lit(None).cast("string").alias("skill"), F.lit(0).alias("m"))
            .unionByName(mentions.select(F.lit(None).cast("string").alias("job_id"), "skill",
                                         F.lit(1).alias("m"))))
    return rows.agg(
        F.approx_count_distinct("job_id", rsd).cast("double").alias("jobs_estimate"),
        F.coalesce(F.sum("m"), F.lit(0)).cast("bigint").alias("mentions"),
        F.approx_count_distinct("skill", rsd).cast("double").alias("skills_estimate"))


def approx_top_skills(mentions: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most-mentioned skills with their mention counts.

    The skill key space is bounded by the taxonomy, so the per-skill counts
    are computed exactly with a map-side-combined aggregation; the estimate
    is the exact count, which meets any error bound.  Ties go to the skill
    first in code-point order.
    """
    counts = mentions.groupBy("skill").agg(F.count(F.lit(1)).cast("double").alias("mentions_estimate"))
    return counts.orderBy(F.desc("mentions_estimate"), F.asc("skill")).limit(n)


def approx_companies_per_skill(mentions: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    """Estimated distinct companies among the postings mentioning each skill.

    ``mentions`` must carry ``company``.
    """
    return mentions.groupBy("skill").agg(
        F.approx_count_distinct("company", rsd).cast("double").alias("companies_estimate"))
