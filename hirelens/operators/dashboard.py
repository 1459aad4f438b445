"""Skill-demand dashboard panels, for the default view and for saved views.

The default view keeps every role, applies no location text and filters
posting dates to the range of all staged dates.  Because that range is
[min, max] of the dates themselves, the filter amounts to "drop undated
postings, unless no posting has a date"; that condition is a scalar
subquery over the staged table, which Spark computes once and reuses.

Saved views are a small configuration table.  Its rows are read on the
driver (with a size check) and each view becomes one literal predicate, so
every posting is tested against all views in a single pass with each
location pattern compiled once; the kept view ids are exploded.
"""

from __future__ import annotations

import logging
import re

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

DEFAULT_TOP_N = 20
DEFAULT_TOP_K = 10
DEFAULT_TREND_SKILL = "python"


def any_dated(staged: DataFrame) -> Column:
    """True when some staged posting has a posted date (a scalar subquery)."""
    return F.coalesce(
        staged.select(F.max(F.col("posted_date").isNotNull()).alias("d")).scalar(), F.lit(False))


def date_bounds(staged: DataFrame) -> DataFrame:
    """Earliest and latest posted date over all staged postings."""
    return staged.agg(F.min("posted_date").alias("min_date"), F.max("posted_date").alias("max_date"))


def role_options(staged: DataFrame) -> DataFrame:
    """Distinct non-null role families, as offered by the role selector."""
    return staged.select("role_family").where(F.col("role_family").isNotNull()).distinct()


def default_view_jobs(staged: DataFrame) -> DataFrame:
    """Staged postings kept by the default view."""
    return staged.where(F.col("posted_date").isNotNull() | ~any_dated(staged))


def number_skills(phrases: DataFrame) -> DataFrame:
    """Each skill of the taxonomy with a number from 0 and the categories that list it.

    The numbers follow code-point order, so they stay the same while the taxonomy does.
    """
    return (phrases.groupBy("skill").agg(F.count(F.lit(1)).alias("categories"))
            .withColumn("number", F.row_number().over(Window.orderBy("skill")).cast("bigint") - 1))


def headline_parts(postings: DataFrame, numbered: DataFrame, by=("posted_date",)) -> DataFrame:
    """Headline counts of each group of postings in a form that can be merged over any groups.

    ``postings`` has one row per posting with its ``skills`` and the ``by`` columns, ``numbered`` comes from
    ``number_skills``. Postings and mentions are sums. Distinct skills, which cannot be added up, are bits of a
    bitmap, in several rows (``bucket``) where a taxonomy outgrows one. All come from one pass over the postings.
    """
    rows = postings.select(*by, F.posexplode_outer("skills").alias("at", "skill")).join(numbered, "skill", "left")
    bit = F.col("number") + 1  # bitmap positions are counted from 1
    return (rows.groupBy(*by, F.bitmap_bucket_number(F.coalesce(bit, F.lit(1))).alias("bucket"))
            .agg(F.count_if(F.coalesce("at", F.lit(0)) == 0).alias("jobs"),
                 F.coalesce(F.sum("categories"), F.lit(0)).alias("mentions"),
                 F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("skills")))


def merge_headlines(parts: DataFrame, by=()) -> DataFrame:
    """Jobs, mentions and distinct skills of merged ``headline_parts``: per ``by`` group, or in one row."""
    buckets = parts.groupBy(*by, "bucket").agg(F.sum("jobs").alias("jobs"), F.sum("mentions").alias("mentions"),
                                               F.bitmap_count(F.bitmap_or_agg("skills")).alias("skills"))
    return buckets.groupBy(*by).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("jobs", "mentions", "skills")])


def default_view_parts(parts: DataFrame) -> DataFrame:
    """The parts that the default view shows: those with a date, or all where none has one."""
    dated = F.max(F.col("posted_date").isNotNull()).over(Window.partitionBy())
    return parts.withColumn("any_dated", dated).where("posted_date IS NOT NULL OR NOT any_dated").drop("any_dated")


def skill_counts(mentions: DataFrame) -> DataFrame:
    """Mention rows per skill."""
    return mentions.groupBy("skill").agg(F.count(F.lit(1)).alias("mentions"))


def top_skills(counts: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The ``n`` skills with most mentions, ties by skill (a top-k, no full sort)."""
    return counts.orderBy(F.desc("mentions"), F.asc("skill")).limit(n)


def skill_options(mentions: DataFrame) -> DataFrame:
    """Distinct non-null skills, as offered by the trend selector."""
    return mentions.select("skill").where(F.col("skill").isNotNull()).distinct()


def skill_trend(mentions: DataFrame, skill: str = DEFAULT_TREND_SKILL) -> DataFrame:
    """Daily mention rows of one skill; empty days are absent, null dates dropped."""
    return (mentions.where((F.col("skill") == F.lit(skill)) & F.col("posted_date").isNotNull())
            .groupBy("posted_date").agg(F.count(F.lit(1)).alias("mentions")))


def skill_trend_all(mentions: DataFrame) -> DataFrame:
    """Daily mention rows of every skill."""
    return (mentions.where(F.col("posted_date").isNotNull())
            .groupBy("skill", "posted_date").agg(F.count(F.lit(1)).alias("mentions")))


def role_skill_counts(mentions: DataFrame) -> DataFrame:
    """Mention rows per role family and skill."""
    return mentions.groupBy("role_family", "skill").agg(F.count(F.lit(1)).alias("mentions"))


def top_per_group(counts: DataFrame, group_cols, k: int, value: str = "mentions",
                  tie: str = "skill") -> DataFrame:
    """At most ``k`` rows per group, most ``value`` first, ties by ``tie``.

    ``row_number() <= k`` is planned as a partial group limit before the
    shuffle and a final one after, so no group is sorted whole.
    """
    w = Window.partitionBy(*group_cols).orderBy(F.desc(value), F.asc(tie))
    return (counts.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") <= k).drop("_rank"))


def top_skills_by_role(role_counts: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The ``k`` most-mentioned skills within each role family."""
    return top_per_group(role_counts, ["role_family"], k)


def category_mentions(mentions: DataFrame) -> DataFrame:
    """Per category: mention rows, distinct postings and distinct skills."""
    return mentions.groupBy("category").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.count_distinct("job_id").alias("postings"),
        F.count_distinct("skill").alias("skills"))


# ---------------------------------------------------------------- saved views

def read_views(views: DataFrame) -> list[dict]:
    """The saved views as dicts; a table of settings that people saved by hand."""
    return [r.asDict() for r in views.collect()]


def location_text(view: dict) -> str:
    """The view's location search text, trimmed ('' when absent)."""
    text = view.get("location_text")
    if text is None:
        return ""
    return text.strip()  # str.strip() removes exactly Python's Unicode whitespace set


def invalid_location_views(spark, view_rows: list[dict]) -> list:
    """Ids of views whose location text is not a valid Java regular expression.

    Patterns are compiled by Spark itself.  Those Python's parser accepts are
    tried together in one probe and the rest one by one; if the joint probe
    fails, the list is halved until the culprits are isolated.
    """
    texts = [(v["view_id"], location_text(v)) for v in view_rows if location_text(v)]
    if not texts:
        return []

    def compiles(patterns) -> bool:
        patterns = [p for p in patterns if p not in _VALID_PATTERNS]
        if not patterns:
            return True
        probe = spark.range(1).select(*[F.lit("").rlike("(?iu)" + p).alias(f"p{i}")
                                        for i, p in enumerate(patterns)])
        try:
            probe.collect()
        except PySparkException as e:  # an invalid pattern raises during planning
            if "PATTERN" not in (e.getCondition() or ""):
                raise
            return False
        _VALID_PATTERNS.update(patterns)
        return True

    def invalid(group):
        if compiles([t for _, t in group]):
            return []
        if len(group) == 1:
            return [group[0][0]]
        mid = len(group) // 2
        return invalid(group[:mid]) + invalid(group[mid:])

    # Python's parser flags the likely culprits first; Spark has the final say.
    suspects = [(vid, t) for vid, t in texts if not _python_compiles(t)]
    likely_ok = [(vid, t) for vid, t in texts if _python_compiles(t)]
    if compiles([t for _, t in likely_ok]):
        bad = [vid for vid, t in suspects if not compiles([t])]
    else:
        bad = invalid(texts)
    for vid in bad:
        log.warning("saved view %s has an invalid location pattern and keeps nothing", vid)
    return bad


# Patterns Spark has compiled before in this process; validity depends only on the text.
_VALID_PATTERNS: set[str] = set()


def _python_compiles(pattern: str) -> bool:
    try:
        re.compile(pattern)
        return True
    except re.error:
        return False


def role_predicate(role: str | None) -> Column:
    """Role family equals ``role`` exactly; "all" (or None) keeps every posting."""
    if role is None or role == "all":
        return F.lit(True)
    return F.col("role_family") == F.lit(role)


def location_predicate(text: str | None, literal: bool = False) -> Column:
    """Location searched for the trimmed ``text``, ignoring Unicode case.

    By default ``text`` is a Java regular expression found anywhere in the
    location; ``literal`` searches for it as plain text.  Blank keeps all.
    """
    text = (text or "").strip()
    if not text:
        return F.lit(True)
    if literal:
        return F.lower(F.col("location")).contains(text.lower())
    return F.col("location").rlike("(?iu)" + text)


def date_predicate(start=None, end=None, dated: Column | None = None) -> Column:
    """Posted date within [start, end] (a None bound is open); undated rows fail.

    With ``dated`` (whether any posting has a date) false, nothing is
    filtered, as when no date could be parsed at all.
    """
    ok = F.col("posted_date").isNotNull()
    if start is not None:
        ok = ok & (F.col("posted_date") >= F.lit(start))
    if end is not None:
        ok = ok & (F.col("posted_date") <= F.lit(end))
    return ok if dated is None else (ok | ~dated)


def filter_role(jobs: DataFrame, role: str | None) -> DataFrame:
    """Postings of one role family, or all for "all"."""
    return jobs.where(role_predicate(role))


def filter_location(jobs: DataFrame, text: str | None, literal: bool = False) -> DataFrame:
    """Postings whose location matches the search text."""
    return jobs.where(location_predicate(text, literal))


def filter_dates(jobs: DataFrame, start=None, end=None) -> DataFrame:
    """Postings dated within [start, end]; when no posting has a date, all of them."""
    return jobs.where(date_predicate(start, end, any_dated(jobs)))


def filtered_mentions(skills: DataFrame, jobs: DataFrame) -> DataFrame:
    """Skill rows of the kept postings, with their role family and posted date."""
    return skills.join(jobs.select("job_id", "role_family", "posted_date"), "job_id")


def _view_predicate(view: dict, dated: Column, invalid: set) -> Column:
    if view["view_id"] in invalid:
        return F.lit(False)
    return (role_predicate(view.get("role_choice"))
            & location_predicate(location_text(view))
            & date_predicate(view.get("start_date"), view.get("end_date"), dated))


def with_view_ids(staged: DataFrame, view_rows: list[dict], invalid=()) -> DataFrame:
    """Staged postings with ``view_ids``: the saved views that keep each posting.

    Work that depends only on the posting (skill matching) can run on these
    rows before ``explode_views`` multiplies them by views.
    """
    invalid = set(invalid)
    dated = F.col("_dated")
    kept = [F.when(_view_predicate(v, dated, invalid), F.lit(v["view_id"]).cast("bigint"))
            for v in view_rows]
    ids = F.array_compact(F.array(*kept)) if kept else F.array().cast("array<bigint>")
    return (staged.withColumn("_dated", any_dated(staged))
            .withColumn("view_ids", ids).drop("_dated")
            .where(F.size("view_ids") > 0))


def explode_views(rows: DataFrame) -> DataFrame:
    """One row per (view, row) from rows carrying ``view_ids``."""
    return rows.select("*", F.explode("view_ids").alias("view_id")).drop("view_ids")


def view_postings(staged: DataFrame, view_rows: list[dict], invalid=()) -> DataFrame:
    """Staged postings with ``view_id``: one row per (view, posting kept by it)."""
    return explode_views(with_view_ids(staged, view_rows, invalid))


def count_by_view(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows of each view per ``keys``, as ``mentions``, from rows carrying ``view_ids``.

    Rows are counted once per distinct set of views, and only these counts are repeated for each view, so the
    shuffle does not grow with the number of views that keep a posting.
    """
    counts = rows.groupBy("view_ids", *keys).agg(F.count(F.lit(1)).alias("n"))
    return explode_views(counts).groupBy("view_id", *keys).agg(F.sum("n").alias("mentions"))


def view_kpis(views: DataFrame, kept: DataFrame, mentions: DataFrame) -> DataFrame:
    """Per view, including views that keep nothing: jobs, mentions, skills.

    ``kept`` holds one row per posting with its ``view_ids``, ``mentions`` its skill rows with the same.
    """
    jobs = count_by_view(kept).withColumnRenamed("mentions", "jobs")
    found = (count_by_view(mentions, "skill").groupBy("view_id")
             .agg(F.sum("mentions").alias("mentions"), F.count("skill").alias("skills")))
    return (views.select("view_id").join(jobs, "view_id", "left").join(found, "view_id", "left")
            .select("view_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                 for c in ("jobs", "mentions", "skills")]))


def view_top_skills(mentions: DataFrame, views: DataFrame) -> DataFrame:
    """Each view's ``top_n`` most-mentioned skills, from skill rows carrying ``view_ids``."""
    w = Window.partitionBy("view_id").orderBy(F.desc("mentions"), F.asc("skill"))
    ranked = count_by_view(mentions, "skill").withColumn("_rank", F.row_number().over(w))
    return (ranked.join(views.select("view_id", "top_n"), "view_id")
            .where(F.col("_rank") <= F.col("top_n"))
            .select("view_id", "skill", "mentions"))


def view_skill_trend(mentions: DataFrame, views: DataFrame) -> DataFrame:
    """Daily mentions of each view's trend skill, compared exactly, from skill rows carrying ``view_ids``."""
    wanted = views.where(F.col("trend_skill").isNotNull()).select(
        "view_id", F.col("trend_skill").alias("skill"))
    return (count_by_view(mentions.where(F.col("posted_date").isNotNull())
                          .join(wanted.select("skill").distinct(), "skill", "left_semi"), "skill", "posted_date")
            .join(wanted, ["view_id", "skill"]).select("view_id", "posted_date", "mentions"))


def view_top_skills_by_role(mentions: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Each view's ``k`` most-mentioned skills per role family, from skill rows carrying ``view_ids``."""
    return top_per_group(count_by_view(mentions, "role_family", "skill"), ["view_id", "role_family"], k)


def view_skill_options(mentions: DataFrame) -> DataFrame:
    """Distinct non-null skills of each view, from skill rows carrying ``view_ids``."""
    return (explode_views(mentions.where(F.col("skill").isNotNull()).select("view_ids", "skill").distinct())
            .select("view_id", "skill").distinct())
