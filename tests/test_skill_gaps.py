"""Taxonomy candidates and the learning path on small made-up postings and against plain Python."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from hirelens.operators.candidates import taxonomy_candidates
from hirelens.operators.learning import skill_learning_path
from hirelens.operators.reports import state_skill_demand
from hirelens.operators.skills import extract_skills
from hirelens.plans import inputs, reports


@pytest.mark.parametrize("limit", [100, 2], ids=["inline", "joined"])
def test_candidates_stand_between_known_skills(spark, limit):
    phrases = spark.createDataFrame([("t", s) for s in ("excel", "sql", "ci/cd", "node.js")], "category string, skill string")
    texts = ["Tools (Excel, Qlik, Stata, and SQL)", "ci, Argo; node.js. Excel, Word", "excel / qlik /  / cd: sql, pig", "", None,
             "Excel, and Qlik, qlik, or sql, Last", "No list at all"]
    rows = [(str(i), ("a", "")[i % 2], t) for i, t in enumerate(texts)]
    staged = spark.createDataFrame(rows, "job_id string, company string, description_full string")
    got = {tuple(r) for r in taxonomy_candidates(staged, phrases, limit).collect()}
    assert got == {("qlik", 3, 2), ("stata", 1, 1), ("argo", 1, 1)}
    assert taxonomy_candidates(staged, phrases.limit(0), limit).isEmpty()


def test_states_are_read_from_the_end_of_a_location(spark):
    places = ["TX", "Hybrid remote in Elton, TX 75001", "Remote", "+3 locations", "Elton, tx", "Elton TX", "", None, "Elton, NY\n"]
    rows = [(p, ["sql"] if i % 2 == 0 else None) for i, p in enumerate(places)]
    got = state_skill_demand(spark.createDataFrame(rows, "location string, skills array<string>")).collect()
    assert [tuple(r)[:5] for r in got] == [("TX", "sql", 1, 2, 0.5)]
    assert got[0].relative_share == pytest.approx(0.5 / (5 / 9))


def plain_path(sets, known, reach, n):
    known, steps = set(known), []
    outside = lambda: [s for s in sets if len(s & known) / len(s) < reach]
    while outside() and len(steps) < n:
        asked = {}
        for skill in (x for s in outside() for x in s - known):
            asked[skill] = asked.get(skill, 0) + 1
        best = min(asked, key=lambda s: (-asked[s], s))
        known.add(best)
        steps.append((len(steps) + 1, best, asked[best], len(sets) - len(outside())))
    return steps


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_learning_path_matches_plain_steps(spark, name):
    folder = data_dir(name)
    found = extract_skills(inputs.staged(spark, folder), inputs.phrases(spark, folder))
    sets = [set(r.s) for r in found.groupBy("job_id").agg(F.collect_set("skill").alias("s")).collect()]
    for known, reach, n in (((), 0.5, 20), (("python", "sql"), 0.7, 5)):
        got = reports.skill_learning_path(spark, folder, known, reach, n).orderBy("step").collect()
        assert [tuple(r) for r in got] == plain_path(sets, known, reach, n)


def test_learning_path_of_no_postings_is_empty(spark):
    none = spark.createDataFrame([([],), (None,)], "skills array<string>")
    assert skill_learning_path(none).isEmpty()


def test_learning_path_finds_the_skills_of_each_posting_once(spark):
    calls = spark.sparkContext.accumulator(0)

    @F.udf("array<string>")
    def skills(text):
        calls.add(1)
        return text.split()

    postings = spark.createDataFrame([("python sql",), ("python",), ("",)], "text string").select(skills("text").alias("skills"))
    assert [r.skill for r in skill_learning_path(postings).collect()] == ["python"]
    assert calls.value == 3
