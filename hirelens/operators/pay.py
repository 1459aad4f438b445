"""Pay as postings state it, and what skills pay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.pay import annual_max, annual_min
from hirelens.functions.text import clean_text
from hirelens.operators.skills import skill_mentions


def salary_text_audit(raw: DataFrame) -> DataFrame:
    """Each distinct cleaned salary text with its distinct records and the yearly range it states.

    Texts are parsed once each, after counting; one that states no yearly amount has no range.
    """
    return (raw.select("record_id", clean_text(F.col("Salary")).alias("salary_raw"))
            .groupBy("salary_raw").agg(F.count_distinct("record_id").alias("records"))
            .select("salary_raw", "records", annual_min(F.col("salary_raw")).alias("annual_min"),
                    annual_max(F.col("salary_raw")).alias("annual_max")))


def skill_pay(staged: DataFrame, phrases: DataFrame) -> DataFrame:
    """Postings per skill, how many state a yearly range, and the exact median of the ranges' middles.

    A phrase listed under several categories is one skill. The median merges counts per distinct pay, so no
    task holds all postings of a skill.
    """
    pay = (annual_min(F.col("salary_raw")) + annual_max(F.col("salary_raw"))) / 2
    found = skill_mentions(staged.withColumn("pay", pay), phrases.dropDuplicates(["skill"]), carry=("pay",))
    return found.groupBy("skill").agg(F.count(F.lit(1)).alias("postings"), F.count("pay").alias("priced_postings"),
                                      F.median("pay").alias("median_pay"))
