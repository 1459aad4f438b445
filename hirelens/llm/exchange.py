"""Blocks of text that ask a spread-out table about their keys, and get the answers back.

A block deals its sorted keys to equal ranges of all 64-bit keys. One task takes a range, sees the keys of
all blocks in it, and answers each block in the order asked. Blocks are stored in buckets by their number,
so that they meet their answers without being moved.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.session import run_dir

# Text bytes of a block, of a bucket of blocks, and for each range of keys.
BLOCK_BYTES, BUCKET_BYTES, RANGE_BYTES = 4 << 20, 32 << 20, 16 << 20
QUESTION, ANSWER = "part int, block long, question binary", "block long, part int, answer binary"


def text_bytes(documents: DataFrame) -> int:
    """Bytes of all texts."""
    return documents.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]


def range_bits(total: int) -> int:
    """First bits of a key that tell its range, for ``total`` bytes of text."""
    return max(0, (total // RANGE_BYTES).bit_length())


def stored_blocks(blocks: DataFrame, name: str, total: int) -> DataFrame:
    """Store rows with a ``block`` number in buckets of their own, for ``total`` bytes of text."""
    spark, table = blocks.sparkSession, f"{name}_{uuid.uuid4().hex}"
    (blocks.write.bucketBy(1 + total // BUCKET_BYTES, "block").option("path", run_dir(spark, f"llm/{name}"))
     .saveAsTable(table))
    out = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # the files stay, and what has been read of the catalogue is enough
    return out


def cut(keys: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """(range, its slice) of every range in which the sorted ``keys`` have any."""
    of = (keys >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(keys), np.int64)
    edges = np.concatenate([[0], np.flatnonzero(np.diff(of)) + 1, [len(keys)]])
    return ((int(of[a]), slice(a, b)) for a, b in zip(edges[:-1], edges[1:], strict=True) if b > a)


def packed(*columns: np.ndarray) -> bytes:
    """Arrays of whole numbers from 0 as planes of bytes, lowest bytes first; high ones compress to almost nothing."""
    out = []
    for column in columns:
        width = -(-int(column.max(initial=0)).bit_length() // 8)
        planes = column.astype(np.uint64).view(np.uint8).reshape(len(column), 8)[:, :width].T
        out += [np.array([len(column), width], np.int64).tobytes(), planes.tobytes()]
    return b"".join(out)


def unpacked(data: bytes) -> list[np.ndarray]:
    """The arrays that ``packed`` was given, as 64-bit integers."""
    columns, at = [], 0
    while at < len(data):
        size, width = map(int, np.frombuffer(data, np.int64, 2, at))
        numbers = np.zeros((size, 8), np.uint8)
        numbers[:, :width] = np.frombuffer(data, np.uint8, size * width, at + 16).reshape(width, size).T
        columns.append(numbers.view(np.int64).ravel())
        at += 16 + size * width
    return columns


def gaps(numbers: np.ndarray) -> np.ndarray:
    """Steps between sorted numbers, the first from 0; ``np.cumsum`` turns them back."""
    return np.diff(numbers, prepend=numbers.dtype.type(0))


def questions(block: int, parts: list[tuple[int, bytes]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([p for p, _ in parts], pa.int32()), pa.array([block] * len(parts), pa.int64()),
         pa.array([q for _, q in parts], pa.binary())], names=["part", "block", "question"])


def answered(asked: DataFrame, answer: Callable[[int, list[bytes]], list[bytes]]) -> DataFrame:
    """Answer all questions of a range together; ``answer`` gets the range and its questions by block."""
    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by("block")
        found = answer(group["part"][0].as_py(), group["question"].to_pylist())
        return pa.table({"block": group["block"], "part": group["part"], "answer": pa.array(found, pa.binary())})
    return asked.groupBy("part").applyInArrow(run, ANSWER)


def replies(answers: pa.Table) -> list[bytes]:
    """The answers that one block got, in the order of its sorted keys."""
    return answers.sort_by("part")["answer"].to_pylist()


def with_replies(blocks: DataFrame, answers: DataFrame, use: Callable[[pa.Table, pa.Table], pa.Table],
                 schema: str) -> DataFrame:
    """``use`` each block together with its answers."""
    return (blocks.groupBy("block").cogroup(answers.withColumnRenamed("block", "home").groupBy("home"))
            .applyInArrow(lambda block, own: use(block, own), schema))
