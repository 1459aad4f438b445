"""Skill taxonomy and skill tagging of postings.

A phrase occurs in a posting when it appears literally in the lower-cased
title + ' ' + description with no ASCII letter or digit directly before or
after it.  This is not ``\\b``: "t-sql" and "my_sql" contain "sql", "mysql"
and "python3" contain neither "sql" nor "python".

The rule has a token form that makes matching cheap.  Split the text into
its maximal runs of ``[a-z0-9]``: a phrase that is itself one such run
("python", "sql", "r") occurs exactly when it is one of the text's tokens,
so all such phrases are found at once by looking the posting's tokens up in
a hash set of the taxonomy.  Any other phrase ("power bi", "c++",
".net") contains an anchor, its longest letter-digit run, which must then
also be a token of the text; only phrases whose anchor is present are
searched for, and only those found are checked with their boundary regex.

Two plans use this:

* ``inline`` (taxonomies up to ``INLINE_PHRASE_LIMIT`` phrases): the phrases
  are literals in one expression evaluated in the scan's stage, with each
  regex compiled once per task.  No shuffle.
* ``anchored`` (any size): the distinct tokens of each posting are joined to
  a table of anchors and only those candidates are checked; work grows with
  the number of tokens, not with tokens x phrases.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions.text import strip_whitespace

INLINE_PHRASE_LIMIT = 5000
# Multi-token phrases each add one regex branch to the inline expression;
# beyond this many the generated code grows too large and the join is used.
INLINE_REGEX_LIMIT = 500

_ALNUM = "a-z0-9"
_TOKEN = f"[{_ALNUM}]+"
_SIGN = f"[^{_ALNUM}\\s]"
_BEFORE = f"(?<![{_ALNUM}])"
_AFTER = f"(?![{_ALNUM}])"


def taxonomy_phrases(taxonomy: DataFrame) -> DataFrame:
    """Distinct ``(category, skill)`` with skills lower-cased and trimmed.

    Blank skills are dropped; a phrase under two categories stays twice.
    """
    skill = F.lower(strip_whitespace(F.col("skill")))
    return (taxonomy.select(F.col("category"), skill.alias("skill"))
            .where(F.col("skill").isNotNull() & (F.col("skill") != ""))
            .distinct())


def phrase_pattern(phrase: str) -> str:
    """Java regex: the literal phrase with no ASCII letter or digit beside it."""
    quoted = "\\Q" + phrase.replace("\\E", "\\E\\\\E\\Q") + "\\E"
    return _BEFORE + quoted + _AFTER


def phrase_pattern_column(phrase: Column) -> Column:
    """``phrase_pattern`` as a column expression."""
    quoted = F.concat(F.lit("\\Q"), F.replace(phrase, F.lit("\\E"), F.lit("\\E\\\\E\\Q")),
                      F.lit("\\E"))
    return F.concat(F.lit(_BEFORE), quoted, F.lit(_AFTER))


def is_single_token(phrase: str) -> bool:
    """True when the phrase is one run of ASCII letters and digits."""
    return re.fullmatch(_TOKEN, phrase) is not None


def phrase_anchor(phrase: str) -> str | None:
    """The phrase's longest run of ASCII letters and digits (first on ties)."""
    runs = re.findall(_TOKEN, phrase)
    return max(runs, key=len) if runs else None


def phrase_anchor_column(phrase: Column) -> Column:
    """A longest letter-digit run of the phrase as a column, null if none."""
    runs = F.regexp_extract_all(phrase, F.lit(_TOKEN), 0)
    longest = F.array_max(F.transform(runs, lambda r: F.struct(F.length(r).alias("n"),
                                                               r.alias("r"))))
    return longest.getField("r")


def searched_text(title: Column, description: Column) -> Column:
    """Lower-cased title, one space, lower-cased description."""
    return F.concat(F.lower(title), F.lit(" "), F.lower(description))


def text_tokens(text: Column) -> Column:
    """Distinct maximal runs of ASCII letters and digits of a lower-cased text."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(_TOKEN), 0))


def _sql_string(value: str) -> str:
    """A Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_list(values) -> str:
    return ", ".join(_sql_string(v) for v in values)


def inline_skill_hits(text_col: str, known_col: str, skills) -> Column:
    """Array of the distinct ``skills`` found, as one literal expression.

    ``text_col`` holds the searched text and ``known_col`` its ``known_tokens``.
    """
    skills = sorted(set(skills))
    single = [s for s in skills if is_single_token(s)]
    other = [s for s in skills if not is_single_token(s)]
    parts = []
    if single:
        parts.append(f"filter({known_col}, t -> t IN ({_sql_list(single)}))")
    if other:
        tests = []
        for s in other:
            a = phrase_anchor(s)
            # A plain search is many times faster than the regex and rules out nearly all texts.
            gate = f"contains({text_col}, {_sql_string(s)})"
            if a:
                gate = f"array_contains({known_col}, {_sql_string(a)}) AND {gate}"
            tests.append(f"IF({gate} AND {text_col} RLIKE {_sql_string(phrase_pattern(s))}, "
                         f"{_sql_string(s)}, NULL)")
        parts.append(f"array_compact(array({', '.join(tests)}))")
    if not parts:
        return F.array().cast("array<string>")
    return F.expr(parts[0] if len(parts) == 1 else f"concat({', '.join(parts)})")


def known_tokens(text: Column, skills) -> Column:
    """Distinct tokens of a lower-cased text that are one of the ``skills`` or the anchor of one.

    Each token is looked up in a set that Spark builds once. ``array_intersect`` would build one of the whole
    taxonomy for every text.
    """
    known = sorted({phrase_anchor(s) for s in skills} - {None})
    if not known:
        return F.array().cast("array<string>")
    return F.array_distinct(F.filter(F.regexp_extract_all(text, F.lit(_TOKEN), 0), lambda t: t.isin(known)))


def _collect_bounded(phrases: DataFrame, limit: int) -> list[tuple[str, str]] | None:
    """The phrases as a list, or None when there are more than ``limit``."""
    rows = phrases.select("category", "skill").limit(limit + 1).collect()
    if len(rows) > limit:
        return None
    return [(r["category"], r["skill"]) for r in rows]


def skill_mentions(postings: DataFrame, phrases: DataFrame, carry=(),
                   method: str = "auto", title_col: str = "title",
                   description_col: str = "description_full") -> DataFrame:
    """One row per (job_id, skill, category) found, plus the ``carry`` columns.

    ``method`` is "inline", "anchored" or "auto" (inline when the taxonomy
    has at most ``INLINE_PHRASE_LIMIT`` phrases, of which at most
    ``INLINE_REGEX_LIMIT`` span more than one token).
    """
    carry = [c for c in carry if c not in ("job_id", "skill", "category")]
    inline = _inline_phrases(phrases, method)
    if inline is None:
        return _anchored_mentions(postings, phrases, carry, title_col, description_col)
    # The size check above bounds this table, so broadcasting it is safe.
    categories = F.broadcast(postings.sparkSession.createDataFrame(inline, "category string, skill string"))
    # The join drops postings without skills. A plain explode would filter them out first, and Spark would
    # evaluate the whole matching expression in that filter, tokens anew for every phrase.
    found = (_inline_hits(postings, inline, carry, title_col, description_col)
             .select("job_id", *carry, F.explode_outer("skills").alias("skill")))
    return found.join(categories, "skill").select("job_id", "skill", "category", *carry)


def posting_skills(postings: DataFrame, phrases: DataFrame, carry=(), method: str = "auto") -> DataFrame:
    """Every posting once, with the distinct skills it mentions: job_id, the ``carry`` columns and ``skills``.

    Postings without any skill stay, with an empty array or null. Store the result before filtering by ``skills``:
    Spark moves such a filter below the matching, which then runs again for every phrase.
    """
    carry = [c for c in carry if c != "job_id"]
    inline = _inline_phrases(phrases, method)
    if inline is not None:
        return _inline_hits(postings, inline, carry, "title", "description_full").select("job_id", *carry, "skills")
    found = (_anchored_mentions(postings, phrases, [], "title", "description_full")
             .groupBy("job_id").agg(F.collect_set("skill").alias("skills")))
    return postings.select("job_id", *carry).join(found, "job_id", "left")


def _inline_phrases(phrases: DataFrame, method: str) -> list[tuple[str, str]] | None:
    """The phrases if ``method`` and their number allow the inline plan."""
    if method not in ("auto", "inline"):
        return None
    inline = _collect_bounded(phrases, INLINE_PHRASE_LIMIT)
    if inline is None and method == "inline":
        raise ValueError(f"more than {INLINE_PHRASE_LIMIT} phrases; use method='anchored'")
    if inline is not None and method == "auto" and len({s for _, s in inline if not is_single_token(s)}) > INLINE_REGEX_LIMIT:
        return None
    return inline


def _inline_hits(postings: DataFrame, inline: list[tuple[str, str]], carry, title_col: str,
                 description_col: str) -> DataFrame:
    text = searched_text(F.col(title_col), F.col(description_col))
    skills = [s for _, s in inline]
    return (postings.select("job_id", *carry, text.alias("_text"))
            .withColumn("_known", known_tokens(F.col("_text"), skills))
            .withColumn("skills", inline_skill_hits("_text", "_known", skills)))


def _anchored_mentions(postings: DataFrame, phrases: DataFrame, carry, title_col: str,
                       description_col: str) -> DataFrame:
    keyed = phrases.select("category", "skill",
                           F.coalesce(phrase_anchor_column(F.col("skill")),
                                      F.regexp_extract("skill", _SIGN, 0)).alias("anchor"),
                           phrase_pattern_column(F.col("skill")).alias("pattern"))
    text = searched_text(F.col(title_col), F.col(description_col))
    docs = postings.select("job_id", *carry, text.alias("_text"))
    # Phrases without an ASCII letter or digit are looked up by their first other character.
    signs = F.array_distinct(F.regexp_extract_all("_text", F.lit(_SIGN), 0))
    tokens = docs.select("job_id", F.explode(F.concat(text_tokens(F.col("_text")), signs)).alias("anchor"))
    candidates = (tokens.join(keyed, "anchor")
                  .select("job_id", "category", "skill", "pattern"))
    return (candidates.join(docs, "job_id")
            .where(F.expr("_text rlike pattern"))
            .select("job_id", "skill", "category", *carry)
            .distinct())


def extract_skills(staged: DataFrame, phrases: DataFrame, method: str = "auto") -> DataFrame:
    """The skill table: one row per (job_id, skill, category) mentioned."""
    return skill_mentions(staged, phrases, method=method).select("job_id", "skill", "category")
