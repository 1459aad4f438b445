"""Skill matching: boundary rule edge cases, and the two plans against brute force."""

import re

import pytest

from hirelens.operators.skills import extract_skills, skill_mentions, taxonomy_phrases
from hirelens.plans import inputs

# Made-up taxonomy covering the awkward phrase shapes.
TAXONOMY = [("languages", "python"), ("languages", "sql"), ("languages", "r"),
            ("languages", "javascript"), ("languages", "c++"), ("databases", "mysql"),
            ("databases", "postgresql"), ("analytics_tools", "power bi"),
            ("analytics_tools", "tableau"), ("ml_tools", "scikit-learn"), ("ml_tools", "sklearn"),
            ("other", ".net"), ("data_engineering", "spark"), ("big_data", "spark"),
            ("languages", "  SQL "), ("data_engineering", "Spark")]

CASES = [
    ("Python, PYTHON and python", {"python"}),
    ("MySQL and PostgreSQL", {"mysql", "postgresql"}),
    ("T-SQL or my_sql", {"sql"}),
    ("R&D team", {"r"}),
    ("JavaScript", {"javascript"}),
    ("Power BI/Tableau", {"power bi", "tableau"}),
    ("scikit-learn (sklearn)", {"scikit-learn", "sklearn"}),
    ("python3 pyspark excellent", set()),
    ("C++ and .NET, not asp.net", {"c++", ".net"}),
    ("Spark jobs", {"spark"}),
]


@pytest.fixture(scope="module")
def phrases(spark):
    return taxonomy_phrases(spark.createDataFrame(TAXONOMY, "category string, skill string"))


def test_taxonomy_is_normalised_and_distinct(phrases):
    rows = sorted((r.category, r.skill) for r in phrases.collect())
    assert ("languages", "sql") in rows and rows.count(("languages", "sql")) == 1
    assert ("big_data", "spark") in rows and ("data_engineering", "spark") in rows
    assert len(rows) == len(set(rows)) == 14


@pytest.mark.parametrize("method", ["inline", "anchored"])
def test_boundary_cases(spark, phrases, method):
    posts = spark.createDataFrame([(f"j{i}", "", text) for i, (text, _) in enumerate(CASES)],
                                  "job_id string, title string, description_full string")
    found = {}
    for r in skill_mentions(posts, phrases, method=method).collect():
        found.setdefault(r.job_id, set()).add(r.skill)
    for i, (_, want) in enumerate(CASES):
        assert found.get(f"j{i}", set()) == want


def test_title_and_description_are_joined_by_a_space(spark, phrases):
    posts = spark.createDataFrame([("a", "Senior Power", "BI reports")],
                                  "job_id string, title string, description_full string")
    assert {r.skill for r in skill_mentions(posts, phrases).collect()} == {"power bi"}


def test_phrase_in_two_categories_gives_two_rows(spark, phrases):
    posts = spark.createDataFrame([("a", "", "we use spark")],
                                  "job_id string, title string, description_full string")
    cats = sorted(r.category for r in skill_mentions(posts, phrases).collect())
    assert cats == ["big_data", "data_engineering"]


def _brute_force(staged_rows, phrase_rows):
    out = set()
    for job_id, title, desc in staged_rows:
        text = title.lower() + " " + desc.lower()
        for category, skill in phrase_rows:
            if re.search(r"(?<![a-z0-9])" + re.escape(skill) + r"(?![a-z0-9])", text):
                out.add((job_id, skill, category))
    return out


@pytest.mark.parametrize("method", ["inline", "anchored"])
def test_plans_match_brute_force_on_real_postings(spark, small_dir, method):
    staged = inputs.staged(spark, small_dir)
    ph = inputs.phrases(spark, small_dir)
    want = _brute_force([(r.job_id, r.title, r.description_full) for r in staged.collect()],
                        [(r.category, r.skill) for r in ph.collect()])
    got = {tuple(r) for r in extract_skills(staged, ph, method=method).collect()}
    assert got == want


def test_no_python_udf_in_the_plan(spark, small_dir):
    staged = inputs.staged(spark, small_dir)
    df = extract_skills(staged, inputs.phrases(spark, small_dir))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


@pytest.mark.parametrize("method", ["inline", "anchored"])
def test_phrases_without_ascii_letters_are_found_by_either_plan(spark, method):
    staged = spark.createDataFrame([("a", "データ engineer", ""), ("b", "x", "know データ, ++"), ("c", "デ", "+")],
                                   "job_id string, title string, description_full string")
    phrases = spark.createDataFrame([("l", "データ"), ("l", "++")], "category string, skill string")
    got = {tuple(r) for r in extract_skills(staged, phrases, method=method).collect()}
    assert got == {("a", "データ", "l"), ("b", "データ", "l"), ("b", "++", "l")}


def test_each_text_is_split_into_tokens_once(spark, phrases):
    posts = spark.createDataFrame([("a", "Senior Power", "BI reports"), ("b", "", "none")],
                                  "job_id string, title string, description_full string")
    found = skill_mentions(posts, phrases, method="inline")
    assert found._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all") == 1


def test_texts_without_the_phrase_are_not_searched_by_regex(spark, phrases):
    posts = spark.createDataFrame([("a", "", "power and bi")], "job_id string, title string, description_full string")
    plan = skill_mentions(posts, phrases, method="inline")._jdf.queryExecution().optimizedPlan().toString()
    assert "Contains(_text" in plan and plan.index("Contains(_text") < plan.index("RLIKE(_text")


def test_tokens_are_looked_up_in_a_set_that_is_not_built_for_every_text(spark, phrases):
    posts = spark.createDataFrame([("a", "", "python, sql")], "job_id string, title string, description_full string")
    plan = skill_mentions(posts, phrases, method="inline")._jdf.queryExecution().optimizedPlan().toString()
    assert "INSET" in plan and "array_intersect" not in plan
