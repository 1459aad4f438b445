"""Keep the staged and skill tables current from raw records read as a stream.

The stream is a Structured Streaming aggregation: per ``job_id`` the state
holds ``min(struct(record_id, ...))``, the survivor so far, checkpointed with
the query's progress.  In update mode each micro-batch emits the postings
whose survivor changed: new postings, and postings for which a late record
with a smaller record_id arrived.  ``foreachBatch`` writes those rows, and
their skill rows, into folders named by the batch id with overwrite, so a
batch replayed after a failure rewrites the same files instead of adding
copies.

The tables are change logs: the staged table is, per ``job_id``, the
emitted row with the smallest record_id (the current survivor), and the
skill table keeps only the skill rows computed from that survivor.  Each
batch also writes per-skill count deltas (new survivors' skills minus those
of the survivors they replace), so running counts are a sum of small
per-batch tables.  A
restart resumes from the checkpoint; exact redeliveries and replays change
nothing because the survivor rule is a minimum.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions.dates import DEFAULT_SNAPSHOT
from hirelens.operators.skills import skill_mentions
from hirelens.operators.staging import _SURVIVOR_FIELDS, cleaned_records, finish_staging
from hirelens.schemas import LANDED_POSTINGS, STAGED_COLUMNS

CHANGES = "staged_changes"
SKILL_CHANGES = "skill_changes"
COUNT_DELTAS = "skill_count_deltas"


def survivor_updates(landed: DataFrame) -> DataFrame:
    """Streaming survivors per job_id (record_id and cleaned fields)."""
    survivor = F.min(F.struct(*[F.col(c) for c in _SURVIVOR_FIELDS])).alias("s")
    return (cleaned_records(landed, clean_long_text=False).groupBy("job_id").agg(survivor)
            .select("job_id", *[F.col(f"s.{c}").alias(c) for c in _SURVIVOR_FIELDS]))


SNAPSHOT_SUFFIX = "_compacted"


def _log(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Rows of change log ``name``: the latest compacted snapshot plus later batches.

    Snapshot rows carry the batch they were compacted up to, so readers
    treat them as one more batch; older batch folders are skipped by
    partition pruning, never read.
    """
    log = spark.read.parquet(f"{table_dir}/{name}")
    try:
        snaps = spark.read.parquet(f"{table_dir}/{name}{SNAPSHOT_SUFFIX}")
    except AnalysisException:
        return log
    upto = snaps.agg(F.max("upto")).scalar()
    snap = snaps.where(F.col("upto") == upto).withColumnRenamed("upto", "batch")
    return snap.unionByName(log.where(F.col("batch") > upto))


def _count_deltas(spark: SparkSession, table_dir: str, batch_id: int, rows: DataFrame,
                  skills: DataFrame) -> DataFrame:
    """Per-skill change of the mention counts caused by this batch.

    Plus the skill rows of the batch's survivors, minus those of the
    survivors they replace: for each changed posting, the smallest record_id
    emitted by earlier batches.  A re-emitted survivor cancels out.
    """
    earlier = F.col("batch") < F.lit(batch_id)
    changed = rows.select("job_id").distinct()
    prev = (_log(spark, table_dir, CHANGES).where(earlier)
            .select("job_id", "record_id").join(changed, "job_id", "left_semi")
            .groupBy("job_id").agg(F.min("record_id").alias("record_id")))
    prev_skills = (_log(spark, table_dir, SKILL_CHANGES).where(earlier)
                   .select("job_id", "record_id", "skill", "category")
                   .join(prev, ["job_id", "record_id"], "left_semi").distinct())
    plus = skills.groupBy("skill").agg(F.count(F.lit(1)).alias("plus"))
    minus = prev_skills.groupBy("skill").agg(F.count(F.lit(1)).alias("minus"))
    delta = F.coalesce(F.col("plus"), F.lit(0)) - F.coalesce(F.col("minus"), F.lit(0))
    return (plus.join(minus, "skill", "full").select("skill", delta.alias("delta"))
            .where(F.col("delta") != 0))


def _write_batch(table_dir: str, phrases: DataFrame | None, snapshot: dt.date):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        part = f"batch={batch_id:012d}"
        rows = finish_staging(batch, snapshot, keep_record_id=True, clean_long_text=True).persist()
        rows.write.mode("overwrite").parquet(f"{table_dir}/{CHANGES}/{part}")
        if phrases is not None:
            skills = (skill_mentions(rows, phrases, carry=("record_id",))
                      .select("job_id", "record_id", "skill", "category").persist())
            skills.write.mode("overwrite").parquet(f"{table_dir}/{SKILL_CHANGES}/{part}")
            (_count_deltas(spark, table_dir, batch_id, rows, skills)
             .write.mode("overwrite").parquet(f"{table_dir}/{COUNT_DELTAS}/{part}"))
            skills.unpersist()
        rows.unpersist()
    return write


def run_staging_stream(spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str,
                       phrases: DataFrame | None = None, max_files_per_trigger: int = 1,
                       snapshot: dt.date = DEFAULT_SNAPSHOT, available_now: bool = True,
                       source_format: str = "parquet", rocksdb_state: bool = False):
    """Consume landed raw files from ``source`` into the staged (and skill) change logs.

    Files are taken oldest first, ``max_files_per_trigger`` per micro-batch.
    With ``available_now`` the query processes what has landed and stops;
    otherwise it keeps running and the caller owns the returned query.
    The state holds one surviving row per posting; ``rocksdb_state`` keeps it
    in RocksDB on executor disks with changelog checkpointing, which large
    tables need.  It must be chosen before the first run of a checkpoint.
    """
    if rocksdb_state:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled",
                       "true")
    landed = (spark.readStream.format(source_format).schema(LANDED_POSTINGS)
              .option("maxFilesPerTrigger", max_files_per_trigger)
              .load(source))
    writer = (survivor_updates(landed.drop("src_file", "loaded_at")).writeStream
              .outputMode("update")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(_write_batch(table_dir, phrases, snapshot)))
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def _current(spark: SparkSession, table_dir: str, upto: int | None = None) -> DataFrame:
    changes = _log(spark, table_dir, CHANGES)
    if upto is not None:
        changes = changes.where(F.col("batch") <= upto)
    survivor = F.min(F.struct("record_id", *[c for c in STAGED_COLUMNS if c != "job_id"]))
    return (changes.groupBy("job_id").agg(survivor.alias("s"))
            .select("job_id", *[F.col(f"s.{c}").alias(c)
                                for c in ["record_id"] + [c for c in STAGED_COLUMNS if c != "job_id"]]))


def staged_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current staged postings: each job_id's surviving row."""
    return _current(spark, table_dir).select(*STAGED_COLUMNS)


def skill_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current skill rows: those computed from each posting's survivor."""
    return _current_skills(spark, table_dir).select("job_id", "skill", "category")


def _current_skills(spark: SparkSession, table_dir: str, upto: int | None = None) -> DataFrame:
    skills = _log(spark, table_dir, SKILL_CHANGES)
    keys = _current(spark, table_dir, upto).select("job_id", "record_id")
    return (skills.join(keys, ["job_id", "record_id"])
            .select("job_id", "record_id", "skill", "category").distinct())


def skill_counts(spark: SparkSession, table_dir: str, up_to_batch: int | None = None) -> DataFrame:
    """Running mention counts per skill: the per-batch deltas summed.

    ``up_to_batch`` gives the counts as they stood after that batch.
    """
    deltas = _log(spark, table_dir, COUNT_DELTAS)
    if up_to_batch is not None:
        deltas = deltas.where(F.col("batch") <= F.lit(up_to_batch))
    return (deltas.groupBy("skill").agg(F.sum("delta").cast("bigint").alias("mentions"))
            .where(F.col("mentions") > 0))


def _last_batch(spark: SparkSession, log_dir: str) -> int:
    """The last batch with rows in a log, -1 if the log has none."""
    try:
        last = spark.read.parquet(log_dir).agg(F.max("batch")).first()[0]
    except AnalysisException:
        return -1
    return -1 if last is None else int(last)


def compact(spark: SparkSession, table_dir: str, with_skills: bool = True) -> int:
    """Fold every batch that is complete in all logs into snapshots; later reads start from them.

    Writes the current survivors (and their skill rows and counts) under
    ``<log>_compacted/upto=<last batch>``, so per-batch work and reads no
    longer grow with the number of batches before it.  Run it while the
    stream is stopped.  A batch that a stop left in some logs only is run again
    by the stream and stays out of the snapshots.  Returns the last batch folded
    in, or -1 if there is none yet.
    """
    logs = [CHANGES, SKILL_CHANGES, COUNT_DELTAS] if with_skills else [CHANGES]
    last = [_last_batch(spark, f"{table_dir}/{name}") for name in logs]
    upto = min(last)
    if upto < 0:
        return upto
    part = f"upto={upto:012d}"
    current = _current(spark, table_dir, upto)
    current.write.mode("overwrite").parquet(f"{table_dir}/{CHANGES}{SNAPSHOT_SUFFIX}/{part}")
    if with_skills:
        skills = _current_skills(spark, table_dir, upto)
        skills.write.mode("overwrite").parquet(
            f"{table_dir}/{SKILL_CHANGES}{SNAPSHOT_SUFFIX}/{part}")
        counts = (skills.groupBy("skill").agg(F.count(F.lit(1)).alias("delta")))
        counts.write.mode("overwrite").parquet(f"{table_dir}/{COUNT_DELTAS}{SNAPSHOT_SUFFIX}/{part}")
    return upto
