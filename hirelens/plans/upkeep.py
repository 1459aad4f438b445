"""Corrections of stored tables: an edited taxonomy, and an employer's takedown request.

Tables are corrected in an order that lets a stopped job be run again: what tells it which rows to change goes last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions.text import clean_text
from hirelens.operators.skills import extract_skills
from hirelens.operators.staging import record_job_ids, stage_postings
from hirelens.plans.inputs import LABELS, RAW
from hirelens.plans.warehouse import SKILLS_TABLE, STAGED_TABLE
from hirelens.sources.keyed import ensure_keyed, replace_rows
from hirelens.sources.tables import read_table

TRAINING_LABELS = "training_labels"
PAIR = ["category", "skill"]


def _postings_per_pair(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, SKILLS_TABLE).groupBy(*PAIR).agg(F.count_distinct("job_id").alias(name))


def apply_taxonomy_change(spark: SparkSession, root: str, old: DataFrame, new: DataFrame) -> DataFrame:
    """Correct the skill table under ``root`` after the phrases changed from ``old`` to ``new``.

    Stored postings are searched for the added phrases only, and only parts of the table with changed rows are
    rewritten. Returns for each pair of either taxonomy whether it was 'added', 'removed' or 'kept', and its
    postings before and after. Making the same change again leaves the table as it is.
    """
    change = F.when(F.col("was").isNull(), "added").when(F.col("is").isNull(), "removed").otherwise("kept")
    pairs = (old.withColumn("was", F.lit(1)).join(new.withColumn("is", F.lit(1)), PAIR, "full")
             .select(*PAIR, change.alias("change")).checkpoint())
    before = _postings_per_pair(spark, root, "postings_before").checkpoint()
    ensure_keyed(spark, root, SKILLS_TABLE, "job_id")
    stored, moved = read_table(spark, root, SKILLS_TABLE), pairs.where("change <> 'kept'")
    found = extract_skills(read_table(spark, root, STAGED_TABLE, ["job_id", "title", "description_full"]),
                           pairs.where("change = 'added'").select(*PAIR)).checkpoint()
    # Rows that are in one of the two only are what has to change.
    there = stored.join(moved, PAIR, "left_semi").select(*found.columns)
    touched = there.exceptAll(found).union(found.exceptAll(there)).select("job_id").distinct().checkpoint()
    right = stored.join(touched, "job_id", "left_semi").join(moved, PAIR, "left_anti").select(*found.columns)
    replace_rows(spark, root, SKILLS_TABLE, touched, right.union(found.join(touched, "job_id", "left_semi").select(*found.columns)))
    after = _postings_per_pair(spark, root, "postings_after")
    return pairs.join(before, PAIR, "left").join(after, PAIR, "left").fillna(0, ["postings_before", "postings_after"])


def remove_employer(spark: SparkSession, root: str, company: str, phrases: DataFrame) -> DataFrame:
    """Take an employer's records out of the raw, staged, skill and both label tables under ``root``.

    The employer's name is compared as cleaned, letter case ignored; a blank one is an error. A posting that
    another employer's record shares is staged again from that record. Label rows go with their posting, and those
    that never matched one stay. Returns each table's rows before and after. An employer without records changes
    nothing.
    """
    name = F.lower(clean_text(F.lit(company)))
    if not spark.range(1).select(name).first()[0]:
        raise ValueError("the employer's name is blank")
    keys = {LABELS: "posting_id", TRAINING_LABELS: "posting_id", SKILLS_TABLE: "job_id", STAGED_TABLE: "job_id",
            RAW: "record_id"}
    sizes = {table: [read_table(spark, root, table).count()] for table in keys}
    raw = read_table(spark, root, RAW)
    theirs = F.lower(clean_text(F.col("Company"))) == name
    records = record_job_ids(raw.where(theirs)).checkpoint()
    if not records.isEmpty():
        postings = records.select("job_id").distinct().checkpoint()
        staged = stage_postings(raw.where(~theirs), keep_record_id=True, only=postings).checkpoint()
        gone = postings.join(staged, "job_id", "left_anti").select(F.col("job_id").alias("posting_id"))
        changes = {LABELS: (gone, None), TRAINING_LABELS: (gone, None), SKILLS_TABLE: (postings, extract_skills(staged, phrases)),
                   STAGED_TABLE: (postings, staged), RAW: (records.select("record_id"), None)}
        for table, (ids, rows) in changes.items():
            ensure_keyed(spark, root, table, keys[table])
            replace_rows(spark, root, table, ids, read_table(spark, root, table).limit(0) if rows is None else rows)
    for table, size in sizes.items():
        size.append(read_table(spark, root, table).count())
    return spark.createDataFrame([(table, *size) for table, size in sizes.items()],
                                 "table_name string, rows_before long, rows_after long")
