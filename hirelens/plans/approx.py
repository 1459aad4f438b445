"""Approximate-count jobs over the default view and all staged postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelens.operators import approx
from hirelens.plans import inputs


def approx_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct postings and skills of the default view."""
    jobs, mentions = inputs.default_view(spark, data_dir, carry=())
    return approx.approx_kpis(jobs, mentions)


def approx_top_skills(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Most-mentioned skills of the default view with bounded-error counts."""
    _, mentions = inputs.default_view(spark, data_dir, carry=())
    return approx.approx_top_skills(mentions, n)


def approx_companies_per_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct employers asking for each skill."""
    staged = inputs.staged(spark, data_dir, columns=("company",) + inputs.SKILL_TEXT)
    return approx.approx_companies_per_skill(inputs.mentions(spark, data_dir, staged, ("company",)))
