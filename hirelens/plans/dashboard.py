"""Skill-demand dashboard jobs: the default view and every saved view.

The default-view jobs compute staged postings and their skill mentions from
the raw table; ``skill_dashboard`` instead refreshes every panel of every
saved view from stored staged and skill tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.operators import dashboard as dash
from hirelens.operators.skills import posting_skills, skill_mentions
from hirelens.plans import inputs
from hirelens.plans.sql_common import DEFAULT_VIEW_CTE, MENTIONS_CTE, STAGED_POSTINGS_CTE
from hirelens.plans.warehouse import SKILLS_TABLE, STAGED_TABLE, write_warehouse
from hirelens.session import run_dir
from hirelens.sources.tables import read_table, replace_table


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest posted date over all staged postings."""
    return dash.date_bounds(inputs.staged(spark, data_dir, columns=("posted_date",)))


def role_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role families offered by the role selector."""
    return dash.role_options(inputs.staged(spark, data_dir, columns=("role_family",)))


def _headline_parts(spark: SparkSession, data_dir: str, by) -> DataFrame:
    """Mergeable headline counts of all staged postings, one group per value of the ``by`` columns."""
    phrases = inputs.phrases(spark, data_dir)
    staged = inputs.staged(spark, data_dir, columns=(*inputs.SKILL_TEXT, *by))
    return dash.headline_parts(posting_skills(staged, phrases, by), dash.number_skills(phrases), by)


def kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline counts of the default view."""
    return dash.merge_headlines(dash.default_view_parts(_headline_parts(spark, data_dir, ("posted_date",))))


def daily_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings, skill mentions and distinct skills of every day and role family, undated postings included."""
    by = ("posted_date", "role_family")
    return dash.merge_headlines(_headline_parts(spark, data_dir, by), by)


def skill_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions per skill in the default view."""
    _, mentions = inputs.default_view(spark, data_dir, carry=())
    return dash.skill_counts(mentions)


def top_skills(spark: SparkSession, data_dir: str, n: int = dash.DEFAULT_TOP_N) -> DataFrame:
    """The ``n`` most-mentioned skills of the default view."""
    return dash.top_skills(skill_counts(spark, data_dir), n)


def skill_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skills offered by the default view's trend selector."""
    _, mentions = inputs.default_view(spark, data_dir, carry=())
    return dash.skill_options(mentions)


def skill_trend(spark: SparkSession, data_dir: str,
                skill: str = dash.DEFAULT_TREND_SKILL) -> DataFrame:
    """Daily mentions of one skill in the default view."""
    _, mentions = inputs.default_view(spark, data_dir, carry=("posted_date",))
    return dash.skill_trend(mentions, skill)


def skill_trend_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mentions of every skill in the default view."""
    _, mentions = inputs.default_view(spark, data_dir, carry=("posted_date",))
    return dash.skill_trend_all(mentions)


def role_skill_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions per role family and skill in the default view."""
    _, mentions = inputs.default_view(spark, data_dir, carry=("role_family",))
    return dash.role_skill_counts(mentions)


def top_skills_by_role(spark: SparkSession, data_dir: str, k: int = dash.DEFAULT_TOP_K) -> DataFrame:
    """The ``k`` most-mentioned skills within each role family."""
    return dash.top_skills_by_role(role_skill_counts(spark, data_dir), k)


def category_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skill demand per taxonomy category in the default view."""
    _, mentions = inputs.default_view(spark, data_dir, carry=())
    return dash.category_mentions(mentions)


# ---------------------------------------------------------------- saved views

# Staged columns the saved-view filters read.
VIEW_COLUMNS = ("role_family", "location", "posted_date")
VIEW_MENTION_COLUMNS = ("view_id", "job_id", "skill", "category", "role_family", "posted_date")


def _views(spark: SparkSession, data_dir: str):
    views = inputs.views(spark, data_dir)
    rows = dash.read_views(views)
    return views, rows, dash.invalid_location_views(spark, rows)


def _view_postings(spark: SparkSession, data_dir: str, staged: DataFrame | None = None):
    """Saved views and the staged postings carrying the ids of the views keeping them."""
    views, rows, invalid = _views(spark, data_dir)
    if staged is None:
        staged = inputs.staged(spark, data_dir, columns=VIEW_COLUMNS + inputs.SKILL_TEXT)
    return views, dash.with_view_ids(staged, rows, invalid)


def view_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(view_id, job_id) for every posting each saved view keeps."""
    _, kept = _view_postings(spark, data_dir)
    return dash.explode_views(kept).select("view_id", "job_id")


def _kept_mentions(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Saved views, the postings that any of them keeps, and their skill rows; both carry ``view_ids``."""
    views, kept = _view_postings(spark, data_dir)
    return views, kept, skill_mentions(kept, inputs.phrases(spark, data_dir),
                                       carry=("view_ids", "role_family", "posted_date"))


def view_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skill rows of the postings each saved view keeps."""
    return dash.explode_views(_kept_mentions(spark, data_dir)[2]).select(*VIEW_MENTION_COLUMNS)


def view_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline counts of every saved view."""
    return dash.view_kpis(*_kept_mentions(spark, data_dir))


def view_top_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each saved view's ``top_n`` most-mentioned skills."""
    views, _, mentions = _kept_mentions(spark, data_dir)
    return dash.view_top_skills(mentions, views)


def view_skill_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mentions of each saved view's trend skill."""
    views, _, mentions = _kept_mentions(spark, data_dir)
    return dash.view_skill_trend(mentions, views)


def view_top_skills_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each saved view's ten most-mentioned skills per role family."""
    return dash.view_top_skills_by_role(_kept_mentions(spark, data_dir)[2])


def view_skill_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skills each saved view offers in its trend selector."""
    return dash.view_skill_options(_kept_mentions(spark, data_dir)[2])


# --------------------------------------------------------------- checking SQL

DATE_BOUNDS_SQL = f"""WITH {STAGED_POSTINGS_CTE}
SELECT min(posted_date) AS min_date, max(posted_date) AS max_date FROM staged"""

ROLE_OPTIONS_SQL = f"""WITH {STAGED_POSTINGS_CTE}
SELECT DISTINCT role_family FROM staged WHERE role_family IS NOT NULL"""

KPIS_SQL = f"""WITH {DEFAULT_VIEW_CTE}
SELECT (SELECT count(DISTINCT job_id) FROM view_jobs) AS jobs,
       (SELECT count(*) FROM view_mentions) AS mentions,
       (SELECT count(DISTINCT skill) FROM view_mentions) AS skills"""

DAILY_HEADLINES_SQL = f"""WITH {MENTIONS_CTE},
jobs AS (SELECT posted_date, role_family, count(*) AS jobs FROM staged GROUP BY ALL),
found AS (SELECT posted_date, role_family, count(*) AS mentions, count(DISTINCT skill) AS skills
          FROM mentions GROUP BY ALL)
SELECT j.posted_date, j.role_family, jobs, coalesce(mentions, 0) AS mentions, coalesce(skills, 0) AS skills
FROM jobs j LEFT JOIN found f ON j.posted_date IS NOT DISTINCT FROM f.posted_date
                             AND j.role_family IS NOT DISTINCT FROM f.role_family"""

SKILL_COUNTS_SQL = f"""WITH {DEFAULT_VIEW_CTE}
SELECT skill, count(*) AS mentions FROM view_mentions GROUP BY skill"""

TOP_SKILLS_SQL = f"""WITH {DEFAULT_VIEW_CTE}
SELECT skill, count(*) AS mentions FROM view_mentions GROUP BY skill
ORDER BY mentions DESC, skill LIMIT 20"""

SKILL_OPTIONS_SQL = f"""WITH {DEFAULT_VIEW_CTE}
SELECT DISTINCT skill FROM view_mentions WHERE skill IS NOT NULL"""

SKILL_TREND_SQL = f"""WITH {DEFAULT_VIEW_CTE}
SELECT posted_date, count(*) AS mentions FROM view_mentions
WHERE skill = 'python' AND posted_date IS NOT NULL GROUP BY posted_date"""

SKILL_TREND_ALL_SQL = f"""WITH {DEFAULT_VIEW_CTE}
SELECT skill, posted_date, count(*) AS mentions FROM view_mentions
WHERE posted_date IS NOT NULL GROUP BY skill, posted_date"""

ROLE_SKILL_COUNTS_SQL = f"""WITH {DEFAULT_VIEW_CTE}
SELECT role_family, skill, count(*) AS mentions FROM view_mentions GROUP BY role_family, skill"""

TOP_SKILLS_BY_ROLE_SQL = f"""WITH {DEFAULT_VIEW_CTE},
counts AS (SELECT role_family, skill, count(*) AS mentions FROM view_mentions
           GROUP BY role_family, skill)
SELECT role_family, skill, mentions FROM counts
QUALIFY row_number() OVER (PARTITION BY role_family ORDER BY mentions DESC, skill) <= 10"""

CATEGORY_MENTIONS_SQL = f"""WITH {DEFAULT_VIEW_CTE}
SELECT category, count(*) AS mentions, count(DISTINCT job_id) AS postings,
       count(DISTINCT skill) AS skills
FROM view_mentions GROUP BY category"""




# ------------------------------------------------------------ whole refresh

def refresh_views(spark: SparkSession, staged: DataFrame, skills: DataFrame,
                  views: DataFrame, out_dir: str) -> DataFrame:
    """Compute every panel of every saved view from stored tables; write each panel.

    Returns, per panel and view, the number of rows written (views without
    rows in a panel are absent from that panel's count).
    """
    rows = dash.read_views(views)
    kept = dash.with_view_ids(staged.select("job_id", "role_family", "location", "posted_date"), rows,
                              dash.invalid_location_views(spark, rows))
    replace_table(kept.drop("location"), out_dir, "kept_postings")
    kept = read_table(spark, out_dir, "kept_postings")
    mentions = kept.join(skills.select("job_id", "skill", "category"), "job_id")
    panels = {
        "view_jobs": dash.explode_views(kept).select("view_id", "job_id", "role_family", "posted_date"),
        "view_mentions": dash.explode_views(mentions).select(*VIEW_MENTION_COLUMNS),
        "view_kpis": dash.view_kpis(views, kept, mentions),
        "view_top_skills": dash.view_top_skills(mentions, views),
        "view_skill_trend": dash.view_skill_trend(mentions, views),
        "view_top_skills_by_role": dash.view_top_skills_by_role(mentions),
        "view_skill_options": dash.view_skill_options(mentions),
    }
    counts = []
    for name, panel in panels.items():
        replace_table(panel, out_dir, name)
        stored = read_table(spark, out_dir, name)
        counts.append(stored.groupBy("view_id").count().select(
            F.lit(name).alias("panel"), "view_id", F.col("count").alias("rows")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def skill_dashboard(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The dashboard's whole refresh from the stored staged and skill tables.

    Builds the warehouse tables first (under ``out_dir``), then refreshes
    every panel of every saved view from them.
    """
    root = out_dir or run_dir(spark, "dashboard")
    write_warehouse(spark, data_dir, f"{root}/warehouse")
    staged = read_table(spark, f"{root}/warehouse", STAGED_TABLE)
    skills = read_table(spark, f"{root}/warehouse", SKILLS_TABLE)
    return refresh_views(spark, staged, skills, inputs.views(spark, data_dir), f"{root}/panels")


# Mentions per skill over all staged postings (no view filter).
ALL_SKILL_COUNTS_SQL = f"""WITH {DEFAULT_VIEW_CTE}
SELECT skill, count(*) AS mentions FROM mentions GROUP BY skill"""
