"""The staging stream, stopped and restarted, ends equal to batch staging."""

from pyspark.sql import functions as F

from hirelens.operators.skills import extract_skills
from hirelens.operators.staging import stage_postings
from hirelens.plans import inputs
from hirelens.schemas import LANDED_POSTINGS
from hirelens.sources.tables import read_table
from hirelens.streaming import staging as stream


def test_stream_with_restart_equals_batch(spark, small_dir, tmp_path):
    raw = read_table(spark, small_dir, "raw_job_postings", LANDED_POSTINGS.fieldNames())
    # Deliver larger record ids first, so late records must replace survivors.
    ordered = raw.withColumn("_part", (F.col("record_id") % 3).cast("int")).cache()
    landing, table, ckpt = tmp_path / "landing", str(tmp_path / "table"), str(tmp_path / "ckpt")
    phrases = inputs.phrases(spark, small_dir)
    for part in (2, 1):
        ordered.where(F.col("_part") == part).drop("_part").write.parquet(str(landing / f"p{part}"))
    stream.run_staging_stream(spark, str(landing / "*"), table, ckpt, phrases=phrases)
    ordered.where(F.col("_part") == 0).drop("_part").write.parquet(str(landing / "p0"))
    # Redeliver a batch: exact copies must change nothing.
    ordered.where(F.col("_part") == 2).drop("_part").write.parquet(str(landing / "p9"))
    stream.run_staging_stream(spark, str(landing / "*"), table, ckpt, phrases=phrases)
    batch = stage_postings(raw.drop("src_file", "loaded_at"))
    assert sorted(stream.staged_table(spark, table).collect()) == sorted(batch.collect())
    skills = extract_skills(batch, phrases)
    assert sorted(stream.skill_table(spark, table).collect()) == sorted(skills.collect())
    counts = {r.skill: r.mentions for r in stream.skill_counts(spark, table).collect()}
    want = {r.skill: r["count"] for r in skills.groupBy("skill").count().collect()}
    assert counts == want


def test_compaction_keeps_results_and_later_batches_apply(spark, small_dir, tmp_path):
    raw = read_table(spark, small_dir, "raw_job_postings", LANDED_POSTINGS.fieldNames())
    parts = raw.withColumn("_part", (F.col("record_id") % 2).cast("int")).cache()
    landing, table, ckpt = tmp_path / "landing", str(tmp_path / "table"), str(tmp_path / "ckpt")
    phrases = inputs.phrases(spark, small_dir)
    parts.where(F.col("_part") == 1).drop("_part").write.parquet(str(landing / "p1"))
    stream.run_staging_stream(spark, str(landing / "*"), table, ckpt, phrases=phrases)
    stream.compact(spark, table)
    parts.where(F.col("_part") == 0).drop("_part").write.parquet(str(landing / "p0"))
    stream.run_staging_stream(spark, str(landing / "*"), table, ckpt, phrases=phrases)
    batch = stage_postings(raw.drop("src_file", "loaded_at"))
    skills = extract_skills(batch, phrases)
    assert sorted(stream.staged_table(spark, table).collect()) == sorted(batch.collect())
    assert sorted(stream.skill_table(spark, table).collect()) == sorted(skills.collect())
    counts = {r.skill: r.mentions for r in stream.skill_counts(spark, table).collect()}
    assert counts == {r.skill: r["count"] for r in skills.groupBy("skill").count().collect()}


def test_compaction_leaves_out_a_batch_that_stopped_between_its_logs(spark, small_dir, tmp_path):
    raw = read_table(spark, small_dir, "raw_job_postings", LANDED_POSTINGS.fieldNames())
    landing, table, ckpt = tmp_path / "landing", str(tmp_path / "table"), tmp_path / "ckpt"
    phrases = inputs.phrases(spark, small_dir)
    for part in (1, 0):
        raw.where(F.col("record_id") % 2 == part).write.parquet(str(landing / f"p{part}"))
        stream.run_staging_stream(spark, str(landing / "*"), table, str(ckpt), phrases=phrases, max_files_per_trigger=100)
    # The second batch's skill rows and its commit are missing, as after a stop between the writes.
    for name in (stream.SKILL_CHANGES, stream.COUNT_DELTAS):
        (tmp_path / "table" / name / "batch=000000000001").rename(tmp_path / f"lost-{name}")
    for name in ("1", ".1.crc"):
        (ckpt / "commits" / name).rename(tmp_path / f"lost-commit-{name}")
    assert stream.compact(spark, table) == 0
    stream.run_staging_stream(spark, str(landing / "*"), table, str(ckpt), phrases=phrases, max_files_per_trigger=100)
    want = extract_skills(stage_postings(raw.drop("src_file", "loaded_at")), phrases)
    assert sorted(stream.skill_table(spark, table).collect()) == sorted(want.collect())
    counts = {r.skill: r.mentions for r in stream.skill_counts(spark, table).collect()}
    assert counts == {r.skill: r["count"] for r in want.groupBy("skill").count().collect()}
