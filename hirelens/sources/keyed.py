"""Keyed tables: stored tables dealt to parts by a key, of which an update rewrites only those it touches.

Rows with the same key lie in the same part. A new version of the table holds the rewritten parts and takes over
the others from earlier versions, and readers see all of an update or nothing of it. ``read_table`` reads such a
table like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.sources import tables

# Parts of a table unless asked otherwise. Choose them so that a part holds about a gigabyte at most.
DEFAULT_PARTS = 64
PART = "key_part"


def _part_of(key: str, parts: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


def _write(df: DataFrame, root: str, name: str, key: str, parts: int, kept: dict[str, str]) -> None:
    spark, version = df.sparkSession, tables.new_version(df.sparkSession, root, name)
    # Rebalancing gives each part few files, and splits large parts over several tasks.
    (df.withColumn(PART, _part_of(key, parts)).hint("rebalance", PART)
     .write.partitionBy(PART).parquet(f"{version}/rows"))
    own = version.rsplit("/", 1)[-1]
    written = {f.split("=")[1]: f"{own}/rows/{f}" for f in tables.subfolders(spark, f"{version}/rows")}
    tables.write_parts_file(spark, version, {"key": key, "parts": parts, "schema": df.schema.jsonValue(),
                                             "folders": kept | written})
    tables.commit_version(spark, root, name, own)


def replace_keyed_table(df: DataFrame, root: str, name: str, key: str, parts: int = DEFAULT_PARTS) -> None:
    """Create or fully replace a table dealt to ``parts`` parts by ``key``."""
    _write(df, root, name, key, parts, {})


def _layout(spark: SparkSession, root: str, name: str) -> dict | None:
    versions = tables.committed_versions(spark, root, name)
    return tables.read_parts_file(spark, versions[-1]) if versions else None


def ensure_keyed(spark: SparkSession, root: str, name: str, key: str, parts: int = DEFAULT_PARTS) -> None:
    """Deal a table that is stored whole, or by another key, to parts; its rows stay the same."""
    layout = _layout(spark, root, name)
    if layout is None or layout["key"] != key:
        replace_keyed_table(tables.read_table(spark, root, name), root, name, key, parts)


def touched_parts(spark: SparkSession, root: str, name: str, keys: DataFrame) -> set[int]:
    """Numbers of the parts in which the rows of ``keys`` (the key column) lie; at most the table's parts."""
    layout = _layout(spark, root, name)
    return {r[0] for r in keys.select(_part_of(layout["key"], layout["parts"])).distinct().collect()}


def replace_rows(spark: SparkSession, root: str, name: str, keys: DataFrame, rows: DataFrame) -> set[int]:
    """Put ``rows`` in place of all stored rows whose key is among ``keys``; returns the parts rewritten.

    Keys of ``rows`` must be among ``keys``. Other parts are neither read nor written, and without keys there is
    no new version. Doing it again changes nothing. One writer at a time.
    """
    layout = _layout(spark, root, name)
    touched = touched_parts(spark, root, name, keys)
    if touched:
        stored = tables.read_table(spark, root, name, parts=touched)
        same = stored[layout["key"]].eqNullSafe(F.col("replaced_key"))  # a null key is replaced like any other
        merged = (stored.join(keys.select(F.col(layout["key"]).alias("replaced_key")), same, "left_anti")
                  .unionByName(rows.select(*stored.columns)))
        _write(merged, root, name, layout["key"], layout["parts"],
               {part: f for part, f in layout["folders"].items() if int(part) not in touched})
    return touched
