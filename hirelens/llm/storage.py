"""Work tables of multi-step jobs, kept in the cluster's shared folder, and a filter by many ids.

A stored table cuts the lineage of iterative jobs and survives the loss of any executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh shared folder and return the table read back."""
    spark = df.sparkSession
    path = run_dir(spark, f"llm/{name}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


# Bits for each id of a filter, and at most in all (16 MB), in pieces of one bitmap each.
ID_BITS, MOST_BITS, PIECE = 16, 1 << 27, 1 << 15


def most_of(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is among ``ids`` and a few others, without moving any row.

    Each id sets one bit of a Bloom filter, which is broadcast and never larger than MOST_BITS. Beyond
    that many ids more other rows pass, so an exact join must follow where it matters.
    """
    ids = stored(ids.select(key), "filter_ids")
    bits = PIECE
    while bits < min(MOST_BITS, ID_BITS * ids.count()):
        bits *= 2
    slot = F.pmod(F.xxhash64(F.col(key)), F.lit(bits))
    maps = (ids.select(slot.alias("slot")).groupBy(F.expr(f"slot div {PIECE}").alias("piece"))
            .agg(F.expr(f"bitmap_construct_agg(slot % {PIECE})").alias("bitmap")))
    byte = "conv(hex(substring(bitmap, cast(slot % {0} div 8 as int) + 1, 1)), 16, 10)".format(PIECE)
    return (rows.withColumn("slot", slot).withColumn("piece", F.expr(f"slot div {PIECE}"))
            .join(F.broadcast(maps), "piece").where(f"shiftright(cast({byte} as int), cast(slot % 8 as int)) & 1 = 1")
            .select(*rows.columns))
