"""The order in which to learn skills so that postings come within reach."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skill_learning_path(postings: DataFrame, known=(), reach: float = 0.5, n: int = 20) -> DataFrame:
    """(step, skill, postings_asking, postings_in_reach): at each step the skill that most postings still need.

    ``postings`` has one array ``skills`` of distinct skills a row. A posting is within reach once the share
    ``reach`` of its skills is known; those without skills don't count. Ties go to the smaller skill. The path ends
    after ``n`` steps or when every posting is within reach.

    Postings that ask for the same skills are counted together first. Each step is one pass over these counts, of
    which the driver gets two rows.
    """
    spark = postings.sparkSession
    sets = (postings.groupBy(F.array_sort("skills").alias("skills")).agg(F.count(F.lit(1)).alias("n")).checkpoint()
            .where(F.size("skills") > 0))
    total = sets.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    learned, steps = list(known), []
    while True:
        have = F.array(*map(F.lit, learned)).cast("array<string>")
        lacking = F.array_except("skills", have)
        # The row without a skill counts the postings out of reach themselves.
        asked = (sets.where((F.size("skills") - F.size(lacking)) / F.size("skills") < reach)
                 .select("n", F.explode(F.concat(F.array(F.lit(None).cast("string")), lacking)).alias("skill"))
                 .groupBy("skill").agg(F.sum("n").alias("n")))
        top = asked.orderBy(F.col("skill").isNotNull(), F.desc("n"), "skill").limit(2).collect()
        if steps:
            steps[-1] += (total - (top[0].n if top else 0),)
        if len(top) < 2 or len(steps) == n:
            return spark.createDataFrame(steps, "step int, skill string, postings_asking long, postings_in_reach long")
        learned.append(top[1].skill)
        steps.append((len(steps) + 1, top[1].skill, top[1].n))
