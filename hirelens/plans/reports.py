"""Whole-table demand reports: every staged posting, no dashboard filter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelens.operators import pay
from hirelens.operators import reports as rep
from hirelens.operators import candidates, learning
from hirelens.operators.skills import extract_skills, posting_skills
from hirelens.operators.staging import record_job_ids
from hirelens.plans import inputs
from hirelens.sources.tables import read_table
from hirelens.plans.sql_common import MENTIONS_CTE, PHRASES_CTE, STAGED_POSTINGS_CTE


def late_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late records of the landed table and the survivors they replaced, to watch the upsert path."""
    loads = read_table(spark, data_dir, inputs.RAW, ["record_id", "loaded_at"])
    return rep.late_records(record_job_ids(inputs.raw_postings(spark, data_dir)).join(loads, "record_id"))


def salary_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cleaned salary texts, how many records carry each, and the yearly range each states."""
    return pay.salary_text_audit(inputs.raw_postings(spark, data_dir))


def skill_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median yearly pay of the postings that mention each skill and state a yearly range."""
    return pay.skill_pay(inputs.staged(spark, data_dir, columns=("salary_raw",) + inputs.SKILL_TEXT),
                         inputs.phrases(spark, data_dir))


def skill_momentum(spark: SparkSession, data_dir: str, days: int = 28) -> DataFrame:
    """Skills gaining or losing ground between the two latest windows of ``days`` posting dates."""
    staged = inputs.staged(spark, data_dir, columns=("posted_date",) + inputs.SKILL_TEXT)
    return rep.skill_momentum(staged, inputs.mentions(spark, data_dir, staged, ("posted_date",)), days)


def location_role_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based role mix per location, every group."""
    return rep.location_role_mix(inputs.staged(spark, data_dir, columns=("location", "role_family")))


def daily_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged postings per posted date and role family."""
    return rep.daily_postings(inputs.staged(spark, data_dir, columns=("posted_date", "role_family")))


def company_skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employer and skill: mentions and the employer's posting count."""
    staged = inputs.staged(spark, data_dir, columns=("company",) + inputs.SKILL_TEXT)
    return rep.company_skill_demand(staged, inputs.mentions(spark, data_dir, staged, ("company",)))


def role_skill_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each role family's postings that mention each skill."""
    staged = inputs.staged(spark, data_dir, columns=("role_family",) + inputs.SKILL_TEXT)
    return rep.role_skill_share(staged, inputs.mentions(spark, data_dir, staged, ("role_family",)))


def skill_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings mentioning each pair of distinct skills."""
    staged = inputs.staged(spark, data_dir, columns=inputs.SKILL_TEXT)
    return rep.skill_pairs(inputs.mentions(spark, data_dir, staged))


def postings_without_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged postings in which no taxonomy skill was found."""
    staged = inputs.staged(spark, data_dir, columns=("role_family",) + inputs.SKILL_TEXT)
    return rep.postings_without_skills(staged, extract_skills(staged, inputs.phrases(spark, data_dir)))


def unmatched_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label rows whose posting id matches no staged posting."""
    return rep.unmatched_labels(inputs.labels(spark, data_dir),
                                inputs.staged(spark, data_dir, columns=()))


def skill_cooccurrence_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skill pairs ranked by how much more often they co-occur than chance."""
    staged = inputs.staged(spark, data_dir, columns=inputs.SKILL_TEXT)
    return rep.skill_cooccurrence_lift(staged, inputs.mentions(spark, data_dir, staged))


def company_role_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role mix per employer with the employer's share of all postings."""
    return rep.company_role_mix(inputs.staged(spark, data_dir, columns=("company", "role_family")))


def state_skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skill demand per US state, and how it compares with demand overall."""
    staged = inputs.staged(spark, data_dir, columns=("location",) + inputs.SKILL_TEXT)
    return rep.state_skill_demand(posting_skills(staged, inputs.phrases(spark, data_dir), ("location",)))


def taxonomy_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms that postings list among known skills but the taxonomy lacks."""
    staged = inputs.staged(spark, data_dir, columns=("company", "description_full"))
    return candidates.taxonomy_candidates(staged, inputs.phrases(spark, data_dir))


def skill_learning_path(spark: SparkSession, data_dir: str, known=(), reach: float = 0.5, n: int = 20) -> DataFrame:
    """In which order to learn skills, beginning with those ``known``."""
    staged = inputs.staged(spark, data_dir, columns=inputs.SKILL_TEXT)
    return learning.skill_learning_path(posting_skills(staged, inputs.phrases(spark, data_dir)), known, reach, n)


# --------------------------------------------------------------- checking SQL

LOCATION_ROLE_MIX_SQL = f"""WITH {STAGED_POSTINGS_CTE}
SELECT location, role_family, count(*) AS postings FROM staged GROUP BY location, role_family"""

DAILY_POSTINGS_SQL = f"""WITH {STAGED_POSTINGS_CTE}
SELECT posted_date, role_family, count(*) AS postings FROM staged
WHERE posted_date IS NOT NULL GROUP BY posted_date, role_family"""

COMPANY_SKILL_DEMAND_SQL = f"""WITH {MENTIONS_CTE}
SELECT m.company, m.skill, count(*) AS mentions,
       (SELECT count(*) FROM staged s WHERE s.company = m.company) AS company_postings
FROM mentions m GROUP BY m.company, m.skill"""

ROLE_SKILL_SHARE_SQL = f"""WITH {MENTIONS_CTE},
per AS (SELECT role_family, skill, count(DISTINCT job_id) AS postings FROM mentions
        GROUP BY role_family, skill),
roles AS (SELECT role_family, count(*) AS role_postings FROM staged GROUP BY role_family)
SELECT per.role_family, skill, postings, role_postings, postings / role_postings AS share
FROM per JOIN roles USING (role_family)"""

SKILL_PAIRS_SQL = f"""WITH {MENTIONS_CTE},
d AS (SELECT DISTINCT job_id, skill FROM mentions)
SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS postings
FROM d a JOIN d b ON a.job_id = b.job_id AND a.skill < b.skill
GROUP BY a.skill, b.skill"""

POSTINGS_WITHOUT_SKILLS_SQL = f"""WITH {MENTIONS_CTE}
SELECT job_id, title, role_family FROM staged
WHERE job_id NOT IN (SELECT job_id FROM mentions)"""

UNMATCHED_LABELS_SQL = f"""WITH {STAGED_POSTINGS_CTE}
SELECT posting_id, title, location, description, role_family_label FROM role_labels
WHERE posting_id NOT IN (SELECT job_id FROM staged)"""

SKILL_COOCCURRENCE_LIFT_SQL = f"""WITH {MENTIONS_CTE},
d AS (SELECT DISTINCT job_id, skill FROM mentions),
n AS (SELECT skill, count(*) AS n FROM d GROUP BY skill),
p AS (SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS postings
      FROM d a JOIN d b ON a.job_id = b.job_id AND a.skill < b.skill GROUP BY 1, 2),
t AS (SELECT count(*) AS total FROM staged)
SELECT p.skill_a, p.skill_b, p.postings, na.n AS postings_a, nb.n AS postings_b,
       p.postings / t.total AS support, p.postings / na.n AS confidence,
       p.postings * t.total / (na.n * nb.n) AS lift
FROM p JOIN n na ON na.skill = p.skill_a JOIN n nb ON nb.skill = p.skill_b, t"""

COMPANY_ROLE_MIX_SQL = f"""WITH {STAGED_POSTINGS_CTE},
c AS (SELECT company, count(*) AS company_postings FROM staged GROUP BY company)
SELECT s.company, s.role_family, count(*) AS postings, c.company_postings,
       c.company_postings / (SELECT count(*) FROM staged) AS company_share
FROM staged s JOIN c USING (company) GROUP BY s.company, s.role_family, c.company_postings"""

STATE_SKILL_DEMAND_SQL = f"""WITH {MENTIONS_CTE},
places AS (SELECT job_id, nullif(regexp_extract(location, '{rep.STATE_PATTERN}', 1), '') AS state FROM staged),
d AS (SELECT DISTINCT job_id, skill FROM mentions),
states AS (SELECT state, count(*) AS state_postings FROM places WHERE state IS NOT NULL GROUP BY state),
overall AS (SELECT skill, count(*) / (SELECT count(*) FROM staged) AS share FROM d GROUP BY skill)
SELECT state, skill, count(*) AS postings, state_postings, count(*) / state_postings AS share,
       count(*) / state_postings / any_value(overall.share) AS relative_share
FROM d JOIN places USING (job_id) JOIN states USING (state) JOIN overall USING (skill)
GROUP BY state, skill, state_postings"""


def _items_sql(text: str) -> str:
    """SQL for a list of lists of items; full stops inside words are set aside as chr(1) while cutting."""
    safe = f"regexp_replace({text}, '\\.([a-zA-Z0-9])', chr(1) || '\\1', 'g')"
    item = "regexp_replace(trim(i, ' '), '^(and|or) ', '')"
    cut = f"string_split_regex(replace(l, chr(1), '.'), '[,;/\u2022]')"
    return f"list_transform(string_split_regex({safe}, '[:().]'), lambda l: list_transform({cut}, lambda i: {item}))"


TAXONOMY_CANDIDATES_SQL = f"""WITH {STAGED_POSTINGS_CTE}, {PHRASES_CTE},
known AS (SELECT skill AS item FROM phrases UNION SELECT unnest(flatten({_items_sql('skill')})) FROM phrases),
lists AS (SELECT job_id, company, unnest({_items_sql('lower(description_full)')}) AS items FROM staged),
numbered AS (SELECT *, row_number() OVER () AS list FROM lists),
items AS (SELECT job_id, company, list, unnest(items) AS item, generate_subscripts(items, 1) AS place FROM numbered),
marked AS (SELECT *, item <> '' AND item IN (SELECT item FROM known) AS hit FROM items),
ends AS (SELECT list, min(place) AS first, max(place) AS last FROM marked WHERE hit GROUP BY list)
SELECT item AS term, count(DISTINCT job_id) AS postings, count(DISTINCT company) AS companies
FROM marked JOIN ends USING (list) WHERE NOT hit AND item <> '' AND place > first AND place < last GROUP BY item"""
