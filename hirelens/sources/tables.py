"""Parquet tables in a folder: plain ``<name>.parquet``, or versions of which readers follow the last committed.

A table that a job replaces lies in ``<name>.versions``: every version in a folder of its own, and one empty
file in ``_commits`` for each that is complete. That file appears in one step, so a stop at any point leaves
either the old or the new table. Earlier versions stay, so that running readers finish; ``superseded_versions``
lists what a clean-up of the store may remove once they have.

A keyed table (``hirelens.sources.keyed``) is dealt to parts by a key, and a version of it may take over parts of
earlier ones. Its file ``parts.json`` lists the folders that make it up.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

PARTS_FILE = "parts.json"


def table_path(root: str, name: str) -> str:
    """Location of the plain table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def _versions(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.versions"


def _store(spark: SparkSession, path: str):
    """(the file system of ``path``, ``path`` as it takes it)."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in a folder."""
    store, place = _store(spark, path)
    return [f.getPath().getName() for f in store.listStatus(place) if f.isDirectory()]


def committed_versions(spark: SparkSession, root: str, name: str) -> list[str]:
    """Complete versions of a table, oldest first; none for a plain or missing table."""
    store, commits = _store(spark, f"{_versions(root, name)}/_commits")
    if not store.exists(commits):
        return []
    return [f"{_versions(root, name)}/{c}" for c in sorted(f.getPath().getName() for f in store.listStatus(commits))]


def superseded_versions(spark: SparkSession, root: str, name: str) -> list[str]:
    """Folders of a table's versions that new readers no longer follow, those of unfinished writes included.

    A write still going on is listed too, so look when no job replaces the table.
    """
    store, folder = _store(spark, _versions(root, name))
    if not store.exists(folder):
        return []
    current = committed_versions(spark, root, name)[-1:]
    used = set(current) | {f for v in current for f in part_folders(spark, root, name, v)}
    old = []
    for version in (f"{_versions(root, name)}/{f}" for f in subfolders(spark, _versions(root, name))):
        if any(f.startswith(f"{version}/") for f in used):  # some of its parts are still in use
            old += {f"{version}/rows/{f}" for f in subfolders(spark, f"{version}/rows")} - used
        elif version not in used and not version.endswith("/_commits"):
            old.append(version)
    return sorted(old)


def read_parts_file(spark: SparkSession, version: str) -> dict | None:
    """What makes up this version of a keyed table; None for a table stored whole."""
    store, path = _store(spark, f"{version}/{PARTS_FILE}")
    if not store.exists(path):
        return None
    stream = store.open(path)
    try:
        return json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def write_parts_file(spark: SparkSession, version: str, parts: dict) -> None:
    """Describe a version of a keyed table, before it is committed."""
    store, path = _store(spark, f"{version}/{PARTS_FILE}")
    stream = store.create(path, False)
    try:
        stream.write(bytearray(json.dumps(parts).encode()))
    finally:
        stream.close()


def part_folders(spark: SparkSession, root: str, name: str, version: str, only=None) -> list[str]:
    """Folders of a keyed table's parts, of those numbered in ``only`` if given; none for a table stored whole."""
    made_of = (read_parts_file(spark, version) or {"folders": {}})["folders"]
    return [f"{_versions(root, name)}/{f}" for part, f in made_of.items() if only is None or int(part) in only]


def _read_version(spark: SparkSession, root: str, name: str, version: str, only=None) -> DataFrame:
    made_of = read_parts_file(spark, version)
    if made_of is None:
        return spark.read.parquet(version)
    schema, folders = StructType.fromJson(made_of["schema"]), part_folders(spark, root, name, version, only)
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def new_version(spark: SparkSession, root: str, name: str) -> str:
    """Folder for the table's next version."""
    last = [v.rsplit("/", 1)[-1] for v in committed_versions(spark, root, name)[-1:]]
    number = int(last[0].split("-")[0]) + 1 if last else 1
    return f"{_versions(root, name)}/{number:012d}-{uuid.uuid4().hex}"


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    """Whether there is a table to read."""
    store, path = _store(spark, table_path(root, name))
    return bool(committed_versions(spark, root, name)) or store.exists(path)


def read_table(spark: SparkSession, root: str, name: str, columns=None, parts=None) -> DataFrame:
    """Scan a stored table, optionally projected; a missing table is an error.

    The projection is a ``select`` so Catalyst prunes the Parquet read to
    those columns. Of a keyed table, ``parts`` may name the only parts to read.
    """
    versions = committed_versions(spark, root, name)
    df = _read_version(spark, root, name, versions[-1], parts) if versions else spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def commit_version(spark: SparkSession, root: str, name: str, version: str) -> None:
    """Make a written version the one that readers follow."""
    store, marker = _store(spark, f"{_versions(root, name)}/_commits/{version}")
    store.create(marker, False).close()


def replace_table(df: DataFrame, root: str, name: str, partition_by=None) -> str:
    """Create or fully replace table ``name``; a rerun gives the same table.

    ``df`` may read the table it replaces. Returns the folder of the new version. One writer at a time: of two
    that commit at once, readers follow one, whole.
    """
    spark = df.sparkSession
    path = new_version(spark, root, name)
    (df.write.partitionBy(*partition_by) if partition_by else df.write).parquet(path)
    commit_version(spark, root, name, path.rsplit("/", 1)[-1])
    return path
