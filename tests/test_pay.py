"""Pay texts and pay per skill against plain Python versions."""

import re
import statistics

import pytest

from conftest import data_dir
from hirelens.functions.pay import annual_max, annual_min
from hirelens.operators.skills import extract_skills
from hirelens.plans import inputs, reports

from pyspark.sql import functions as F

AMOUNT = r"\$([0-9]+|[0-9]{1,3}(?:,[0-9]{3})+)(\.[0-9]+)?(K?)"


def plain_range(text):
    text = re.sub("^estimated ", "", text, flags=re.I | re.A)

    def number(whole, part, k):
        return float(f"{whole.replace(',', '')}{part or ''}{'e3' if k else ''}")
    for form, low, high in ((f"{AMOUNT} - {AMOUNT} a year", 0, 3), (f"from {AMOUNT} a year", 0, None),
                            (f"up to {AMOUNT} a year", None, 0), (f"{AMOUNT} a year", 0, 0)):
        if m := re.fullmatch(form, text, flags=re.I | re.A):
            return tuple(None if i is None else number(*m.groups()[i:i + 3]) for i in (low, high))
    return None, None


def test_pay_texts_match_plain_parsing(spark):
    # Made-up texts.
    texts = ["Estimated $88.5K - $111K a year", "$1,234,567 a year", "FROM $90000 A YEAR", "up to $80.25k a year", "$12,34 a year",
             "$50 an hour", "", "$100K - $120K a year plus bonus", "Estimated Estimated $1 a year", "$1234,567 a year", "$5. a year",
             "$0.07K a year", "From $1 - $2 a year", "$９0 a year"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", annual_min(F.col("t")), annual_max(F.col("t"))).collect()
    assert {r[0]: (r[1], r[2]) for r in rows} == {t: plain_range(t) for t in texts}
    assert plain_range(texts[0]) == (88500, 111000)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_pay_per_skill_matches_plain_medians(spark, name):
    folder = data_dir(name)
    audit = {r.salary_raw: (r.annual_min, r.annual_max) for r in reports.salary_text_audit(spark, folder).collect()}
    assert audit == {t: plain_range(t) for t in audit}
    staged = inputs.staged(spark, folder)
    salary, postings = dict(staged.select("job_id", "salary_raw").collect()), {}
    for job, skill in extract_skills(staged, inputs.phrases(spark, folder)).select("job_id", "skill").distinct().collect():
        postings.setdefault(skill, []).append(plain_range(salary[job]))
    want = {}
    for skill, found in postings.items():
        pay = [(a + b) / 2 for a, b in found if a is not None and b is not None]
        want[skill] = (len(found), len(pay), statistics.median(pay) if pay else None)
    assert {r[0]: tuple(r[1:]) for r in reports.skill_pay(spark, folder).collect()} == want
