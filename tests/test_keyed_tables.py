"""Keyed tables: updates equal a full rewrite, touch few parts, and a stop leaves the old table."""

import pytest
from pyspark.sql import functions as F

from hirelens.operators import staging
from hirelens.plans import warehouse
from hirelens.schemas import SCRAPED_COLUMNS
from hirelens.sources import keyed, tables
from hirelens.sources.keyed import replace_keyed_table, replace_rows
from hirelens.sources.tables import read_table, superseded_versions


def stored(spark, root):
    return sorted(map(tuple, read_table(spark, root, "t").collect()))


def test_an_update_rewrites_only_the_parts_it_touches(spark, tmp_path):
    root = str(tmp_path)
    replace_keyed_table(spark.range(100).selectExpr("id", "id * 2 AS v"), root, "t", "id", 16)
    before = set(read_table(spark, root, "t").inputFiles())
    rows = spark.createDataFrame([(7, 1), (7, 2), (200, 3)], "id long, v long")
    keys = spark.createDataFrame([(7,), (8,), (200,)], "id long")  # 8 gets no row, so it goes
    want = sorted([(i, 2 * i) for i in range(100) if i not in (7, 8)] + [(7, 1), (7, 2), (200, 3)])
    for _ in range(2):
        assert 1 <= len(replace_rows(spark, root, "t", keys, rows)) <= 3
        assert stored(spark, root) == want
    current = set(read_table(spark, root, "t").inputFiles())
    assert len(before & current) >= len(before) - 3
    old = superseded_versions(spark, root, "t")
    assert old and not [f for f in current for o in old if f"{o}/" in f]
    assert replace_rows(spark, root, "t", keys.limit(0), rows.limit(0)) == set()


def test_an_empty_keyed_table_keeps_its_columns_and_takes_rows(spark, tmp_path):
    root = str(tmp_path)
    empty = spark.createDataFrame([], "id string, v int")
    replace_keyed_table(empty, root, "t", "id", 4)
    assert read_table(spark, root, "t").schema == empty.schema and stored(spark, root) == []
    rows = spark.createDataFrame([(None, 1), ("a", None)], "id string, v int")
    for _ in range(2):
        replace_rows(spark, root, "t", rows.select("id"), rows)
        assert read_table(spark, root, "t").count() == 2


def test_a_stop_before_the_commit_leaves_the_table_as_it_was(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    replace_keyed_table(spark.range(9), root, "t", "id", 4)

    def stop(*_):
        raise KeyboardInterrupt

    for step in ("write_parts_file", "commit_version"):
        with monkeypatch.context() as stopped:
            stopped.setattr(tables, step, stop)
            with pytest.raises(KeyboardInterrupt):
                replace_rows(spark, root, "t", spark.range(3), spark.range(3).where("id > 0"))
        assert stored(spark, root) == [(i,) for i in range(9)]
    replace_rows(spark, root, "t", spark.range(3), spark.range(3).where("id > 0"))
    assert stored(spark, root) == [(i,) for i in range(1, 9)]


def test_a_small_batch_rewrites_a_small_share_of_the_staged_postings(spark, small_dir, tmp_path):
    root = str(tmp_path)
    raw = read_table(spark, small_dir, "raw_job_postings", ["record_id", *SCRAPED_COLUMNS])
    last = raw.agg(F.max("record_id")).first()[0]
    replace_keyed_table(staging.stage_postings(raw.where(F.col("record_id") < last), keep_record_id=True), root,
                        warehouse.STAGED_TABLE, "job_id")
    before = set(read_table(spark, root, warehouse.STAGED_TABLE).inputFiles())
    batch = raw.where(F.col("record_id") == last).withColumn("Title", F.lit("Invented title of the test"))
    after = set(warehouse.upsert_staged_table(spark, root, batch).inputFiles())
    assert len(after - before) == 1 and len(before - after) <= 1
    assert set(warehouse.upsert_staged_table(spark, root, batch).inputFiles()) == after
    assert keyed.touched_parts(spark, root, warehouse.STAGED_TABLE, read_table(spark, root, warehouse.STAGED_TABLE)) > {0}
