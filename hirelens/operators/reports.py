"""Whole-table demand reports over staged postings and their skills.

Every report aggregates before it joins: per-group counts are combined
map-side, so a dominant employer or location costs one partial row per input
partition, and the joins that follow match aggregated rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def location_role_mix(staged: DataFrame) -> DataFrame:
    """Staged postings per (location, role_family), every group."""
    return staged.groupBy("location", "role_family").agg(F.count(F.lit(1)).alias("postings"))


def daily_postings(staged: DataFrame) -> DataFrame:
    """Dated staged postings per (posted_date, role_family)."""
    return (staged.where(F.col("posted_date").isNotNull())
            .groupBy("posted_date", "role_family").agg(F.count(F.lit(1)).alias("postings")))


def company_skill_demand(staged: DataFrame, mentions: DataFrame) -> DataFrame:
    """Per (company, skill): mention rows, and the company's staged postings.

    ``mentions`` must carry ``company``.
    """
    per_skill = mentions.groupBy("company", "skill").agg(F.count(F.lit(1)).alias("mentions"))
    per_company = staged.groupBy("company").agg(F.count(F.lit(1)).alias("company_postings"))
    return (per_skill.join(per_company, "company")
            .select("company", "skill", "mentions", "company_postings"))


def role_skill_share(staged: DataFrame, mentions: DataFrame) -> DataFrame:
    """Share of each role's postings mentioning each skill (any category).

    ``mentions`` must carry ``role_family``.  The role totals have one row
    per rule outcome (six at most), so broadcasting them is bounded.
    """
    per_skill = (mentions.select("job_id", "role_family", "skill").distinct()
                 .groupBy("role_family", "skill").agg(F.count(F.lit(1)).alias("postings")))
    per_role = staged.groupBy("role_family").agg(F.count(F.lit(1)).alias("role_postings"))
    return (per_skill.join(F.broadcast(per_role), "role_family")
            .select("role_family", "skill", "postings", "role_postings",
                    (F.col("postings") / F.col("role_postings")).alias("share")))


def skill_pairs(mentions: DataFrame) -> DataFrame:
    """Postings mentioning each unordered pair of distinct skills.

    Each posting's sorted distinct skills (at most the taxonomy's size) are
    turned into pairs inside the row, then counted with map-side combine;
    there is no self-join.
    """
    per_posting = (mentions.groupBy("job_id")
                   .agg(F.array_sort(F.collect_set("skill")).alias("skills")))
    pairs = F.flatten(F.transform(
        F.col("skills"),
        lambda a, i: F.transform(F.slice(F.col("skills"), i + 2, F.size(F.col("skills"))),
                                 lambda b: F.struct(a.alias("skill_a"), b.alias("skill_b")))))
    return (per_posting.where(F.size("skills") >= 2)
            .select(F.explode(pairs).alias("p"))
            .groupBy(F.col("p.skill_a").alias("skill_a"), F.col("p.skill_b").alias("skill_b"))
            .agg(F.count(F.lit(1)).alias("postings")))


def postings_without_skills(staged: DataFrame, skills: DataFrame) -> DataFrame:
    """Staged postings with no skill row."""
    return (staged.join(skills.select("job_id"), "job_id", "left_anti")
            .select("job_id", "title", "role_family"))


def unmatched_labels(labels: DataFrame, staged: DataFrame) -> DataFrame:
    """Label rows whose posting_id matches no staged job_id exactly."""
    keys = staged.select(F.col("job_id").alias("posting_id"))
    return labels.join(keys, "posting_id", "left_anti").select(*labels.columns)


def skill_cooccurrence_lift(staged: DataFrame, mentions: DataFrame) -> DataFrame:
    """Skill pairs with support, confidence and lift over all staged postings.

    support = pair postings / all postings; confidence = pair postings /
    postings of skill_a; lift = support / (share of skill_a x share of
    skill_b), above 1 when the two are asked for together more often than
    chance.  The postings' skills are checkpointed, as pairs and per-skill
    totals both count them.  Per-skill totals have one row per mentioned
    skill; adaptive execution broadcasts them once their measured size
    allows.  The posting total is a scalar subquery.
    """
    found = mentions.select("job_id", "skill").distinct().checkpoint()
    pairs = skill_pairs(found)
    per_skill = found.groupBy("skill").agg(F.count(F.lit(1)).alias("n"))
    total = staged.select(F.count(F.lit(1)).alias("n")).scalar()
    a = per_skill.select(F.col("skill").alias("skill_a"), F.col("n").alias("postings_a"))
    b = per_skill.select(F.col("skill").alias("skill_b"), F.col("n").alias("postings_b"))
    joined = pairs.join(a, "skill_a").join(b, "skill_b")
    return joined.select(
        "skill_a", "skill_b", "postings", "postings_a", "postings_b",
        (F.col("postings") / total).alias("support"),
        (F.col("postings") / F.col("postings_a")).alias("confidence"),
        (F.col("postings") * total / (F.col("postings_a") * F.col("postings_b"))).alias("lift"))


def company_role_mix(staged: DataFrame) -> DataFrame:
    """Role family mix per employer and the employer's share of all postings."""
    per_role = staged.groupBy("company", "role_family").agg(F.count(F.lit(1)).alias("postings"))
    per_company = staged.groupBy("company").agg(F.count(F.lit(1)).alias("company_postings"))
    total = staged.select(F.count(F.lit(1)).alias("n")).scalar()
    return (per_role.join(per_company, "company")
            .select("company", "role_family", "postings", "company_postings",
                    (F.col("company_postings") / total).alias("company_share")))


def late_records(keyed: DataFrame) -> DataFrame:
    """Records loaded after a later-numbered record of their posting, with the survivor each replaced.

    ``keyed`` holds record_id, job_id and loaded_at; exact redeliveries count once. Each posting's
    load moments are reduced to their smallest and largest record before they are put in order.
    """
    keyed = keyed.select("record_id", "job_id", "loaded_at").distinct()
    before = Window.partitionBy("job_id").orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, -1)
    moments = (keyed.groupBy("job_id", "loaded_at")
               .agg(F.min("record_id").alias("first"), F.max("record_id").alias("last"))
               .select("job_id", "loaded_at", "first", F.max("last").over(before).alias("largest"),
                       F.min(F.struct("first", "loaded_at")).over(before).alias("survivor"))
               .where("largest IS NOT NULL"))
    replaced = (F.col("record_id") == F.col("first")) & (F.col("record_id") < F.col("survivor.first"))
    return (keyed.join(moments, ["job_id", "loaded_at"]).where("record_id < largest")
            .select("record_id", "job_id", "loaded_at",
                    F.when(replaced, F.col("survivor.first")).alias("replaced_record_id"),
                    F.when(replaced, F.col("survivor.loaded_at")).alias("replaced_loaded_at")))


def skill_momentum(staged: DataFrame, mentions: DataFrame, days: int = 28) -> DataFrame:
    """Each skill's share of postings in the latest ``days`` dates against as many dates before.

    ``mentions`` carries ``posted_date``. Skills that neither window mentions are left out.
    """
    age = F.datediff(staged.select(F.max("posted_date")).scalar(), "posted_date")
    recent, earlier = age < days, age.between(days, 2 * days - 1)
    counts = (mentions.select("job_id", "skill", "posted_date").distinct().groupBy("skill")
              .agg(F.count_if(recent).alias("recent_postings"), F.count_if(earlier).alias("earlier_postings"))
              .where("recent_postings + earlier_postings > 0"))
    share = lambda part, window: F.col(part) / F.nullif(staged.select(F.count_if(window)).scalar(), F.lit(0))
    return (counts.withColumn("recent_share", share("recent_postings", recent))
            .withColumn("earlier_share", share("earlier_postings", earlier))
            .withColumn("share_change", F.col("recent_share") - F.col("earlier_share")))


# Postal codes of the 50 US states and the District of Columbia.
STATES = ("AL AK AZ AR CA CO CT DE DC FL GA HI ID IL IN IA KS KY LA ME MD MA MI MN MS MO MT NE NV NH NJ NM NY NC ND OH OK OR "
          "PA RI SC SD TN TX UT VT VA WA WV WI WY").split()
# The code ends the location, or a ZIP code after it does.
STATE_PATTERN = rf"(?:^|, )({'|'.join(STATES)})(?: [0-9]{{5}})?\z"


def state_skill_demand(postings: DataFrame) -> DataFrame:
    """Per US state and skill: postings, their share of the state's, and that share relative to all postings.

    ``postings`` has one row per posting with its location and array of distinct ``skills``, which may be empty or
    null. Each state's row without a skill counts its postings, so that one pass gives all numbers.
    """
    state = F.nullif(F.regexp_extract("location", STATE_PATTERN, 1), F.lit(""))
    skills = F.concat(F.array(F.lit(None).cast("string")), F.coalesce("skills", F.array().cast("array<string>")))
    no_skill = F.col("skill").isNull()
    in_state = Window.partitionBy("state")
    return (postings.select(state.alias("state"), F.explode(skills).alias("skill"))
            .groupBy("state", "skill").agg(F.count(F.lit(1)).alias("postings"))
            .withColumn("everywhere", F.sum("postings").over(Window.partitionBy("skill")))
            .withColumn("state_postings", F.max(F.when(no_skill, F.col("postings"))).over(in_state))
            .withColumn("all_postings", F.max(F.when(no_skill, F.col("everywhere"))).over(in_state))
            .where(F.col("state").isNotNull() & ~no_skill)
            .withColumn("share", F.col("postings") / F.col("state_postings"))
            .select("state", "skill", "postings", "state_postings", "share",
                    (F.col("share") / (F.col("everywhere") / F.col("all_postings"))).alias("relative_share")))
