"""SQL restatements of the staging and tagging rules, for checking the jobs.

These are plain DuckDB SQL over tables registered under their stored names.
They spell out the same rules as the Spark operators with independent
machinery (RE2 regexes, ``strptime``, window dedupe), so a test comparing
the two catches a slip in either.  The jobs themselves never run them.
"""

from __future__ import annotations

from hirelens.functions.dates import DEFAULT_SNAPSHOT, _FIRST_DAY
from hirelens.functions.text import MISSING_MARKERS, WHITESPACE_RUN

_MARKERS = ", ".join("'" + m + "'" for m in MISSING_MARKERS)
_SNAP = f"DATE '{DEFAULT_SNAPSHOT.isoformat()}'"
_MAX_DAYS = (DEFAULT_SNAPSHOT - _FIRST_DAY).days
_DAYS = r"([0-9]+) *\+? *day"


def clean_sql(col: str) -> str:
    """SQL for the cleaning rule of one column."""
    return (f"CASE WHEN {col} IS NULL OR {col} IN ({_MARKERS}) THEN '' "
            f"ELSE trim(regexp_replace({col}, '{WHITESPACE_RUN}', ' ', 'g'), ' ') END")


def strip_sql(col: str) -> str:
    """SQL trimming Unicode whitespace at both ends."""
    return f"regexp_replace({col}, '^{WHITESPACE_RUN}|{WHITESPACE_RUN}$', '', 'g')"


def posted_date_sql(raw: str) -> str:
    """SQL for resolving a cleaned date text."""
    t = f"lower({raw})"
    n = f"TRY_CAST(regexp_extract({t}, '{_DAYS}', 1) AS BIGINT)"
    return f"""CASE WHEN {raw} = '' THEN NULL
      WHEN contains({t}, 'today') OR contains({t}, 'just posted') THEN {_SNAP}
      WHEN regexp_matches({t}, '{_DAYS}') THEN
        CASE WHEN {n} <= {_MAX_DAYS} THEN CAST({_SNAP} - CAST({n} AS INTEGER) AS DATE) END
      ELSE COALESCE(
        CASE WHEN regexp_full_match({raw}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
             THEN CAST(try_strptime({raw}, '%Y-%m-%d') AS DATE) END,
        CASE WHEN regexp_full_match({raw}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
             THEN CAST(try_strptime({raw}, '%m/%d/%Y') AS DATE) END,
        CASE WHEN regexp_full_match({t}, '[a-z]{{3}} [0-9]{{1,2}}, [0-9]{{4}}')
             THEN CAST(try_strptime({t}, '%b %d, %Y') AS DATE) END,
        CASE WHEN regexp_full_match({t}, '(january|february|march|april|may|june|july|august|september|october|november|december) [0-9]{{1,2}}, [0-9]{{4}}')
             THEN CAST(try_strptime({t}, '%B %d, %Y') AS DATE) END,
        CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}-[a-z]{{3}}-[0-9]{{4}}')
             THEN CAST(try_strptime({t}, '%d-%b-%Y') AS DATE) END)
    END"""


def role_family_sql(title: str) -> str:
    """SQL for the ordered title rules."""
    t = f"lower({title})"
    return f"""CASE WHEN contains({t}, 'data engineer') THEN 'data_engineer'
      WHEN contains({t}, 'data analyst') OR contains({t}, 'business analyst') THEN 'data_analyst'
      WHEN contains({t}, 'data scientist') THEN 'data_scientist'
      WHEN contains({t}, 'machine learning') THEN 'ml_engineer'
      WHEN contains({t}, 'bi ') OR contains({t}, 'business intelligence') THEN 'bi'
      ELSE 'other' END"""


# Raw records cleaned and keyed (one row per raw row).
KEYED_RECORDS_CTE = f"""keyed_records AS (
  SELECT *, substr(sha256(title || '|' || company || '|' || location || '|'
                          || posted_date_raw || '|' || job_link), 1, 16) AS job_id
  FROM (SELECT record_id,
          {clean_sql('Title')} AS title, {clean_sql('Company')} AS company,
          {clean_sql('Location')} AS location,
          CASE WHEN isnan(Rating) THEN NULL ELSE Rating END AS rating,
          {clean_sql('Date')} AS posted_date_raw, {clean_sql('Salary')} AS salary_raw,
          {clean_sql('Links')} AS job_link, {clean_sql('Description')} AS description_short,
          {clean_sql('Descriptions')} AS description_full
        FROM raw_job_postings))"""

# The staged postings table.
STAGED_POSTINGS_CTE = KEYED_RECORDS_CTE + f""",
staged AS (
  SELECT job_id, title, company, location, rating,
         {posted_date_sql('posted_date_raw')} AS posted_date,
         posted_date_raw, salary_raw, job_link, description_short, description_full,
         {role_family_sql('title')} AS role_family
  FROM keyed_records
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY record_id) = 1)"""

# Normalised taxonomy phrases.
PHRASES_CTE = f"""phrases AS (
  SELECT DISTINCT category, lower({strip_sql('skill')}) AS skill
  FROM skill_taxonomy WHERE lower({strip_sql('skill')}) <> '')"""

# Skill rows of every staged posting, with the posting's columns.
MENTIONS_CTE = STAGED_POSTINGS_CTE + ",\n" + PHRASES_CTE + """,
texts AS (SELECT *, lower(title) || ' ' || lower(description_full) AS txt FROM staged),
mentions AS (
  SELECT DISTINCT t.job_id, p.skill, p.category, t.role_family, t.posted_date, t.company
  FROM texts t JOIN phrases p ON contains(t.txt, p.skill)
  WHERE regexp_matches(t.txt, '(^|[^a-z0-9])' || regexp_escape(p.skill) || '($|[^a-z0-9])'))"""

# Default dashboard view: undated postings dropped when any posting has a date.
DEFAULT_VIEW_CTE = MENTIONS_CTE + """,
view_jobs AS (
  SELECT * FROM staged
  WHERE posted_date IS NOT NULL OR NOT EXISTS (SELECT 1 FROM staged WHERE posted_date IS NOT NULL)),
view_mentions AS (SELECT m.* FROM mentions m JOIN view_jobs j USING (job_id))"""
