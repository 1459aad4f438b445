"""Near-duplicate documents: minima of many universal hashes, banding, verified links, components.

A pair of documents that share a band of minima is a candidate. The smallest document of each band
value is its pivot, and all documents with a common pivot form a cell, so that every candidate pair
lies in some cell while a document enters few cells. Cells compare whole shingle sets and return
only as many links as join their documents, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.components import connected_components
from hirelens.llm.storage import most_of, stored
from hirelens.llm.texts import distinct_words, hash_words, mix, slices
from hirelens.sources.tables import read_table

# A pair at similarity 0.8 shares none of the bands with probability (1 - 0.8**6)**40 = 5e-6.
BANDS, ROWS = 40, 6
# Documents compared in one task; a larger cell is compared block against block.
CELL_BLOCK = 1000
# Columns of the membership matrix held at a time.
MATRIX_COLUMNS = 8192


def universal_hashes(count: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Odd multipliers and offsets of ``count`` hash functions x -> a * x + b modulo 2**32."""
    rng = np.random.default_rng(seed)
    a = rng.integers(0, 1 << 31, count, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    return a[:, None], rng.integers(0, 1 << 32, count, dtype=np.uint32)[:, None]


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text with fewer words is one shingle; a null text or one without words has none.
    """
    distinct, codes, offsets = distinct_words(texts)
    hashes = hash_words(distinct)[codes]
    with np.errstate(over="ignore"):
        rolled = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
        for i in range(words):
            rolled = mix(rolled + hashes[i:i + len(rolled)])
        for a, b in zip(offsets[:-1], offsets[1:], strict=True):
            if b - a >= words:
                yield np.unique(rolled[a:b - words + 1])
            elif b > a:
                whole = np.full(1, b - a, np.uint64)
                for h in hashes[a:b]:
                    whole = mix(whole + h)
                yield whole
            else:
                yield np.zeros(0, np.uint64)


def minima(shingles: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over the set."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(a), 0xFFFFFFFF, np.uint32)
    for i in range(0, len(short), 2048):
        least = np.minimum(least, (a * short[i:i + 2048] + b).min(axis=1))
    return least


def band_values(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit value per document and band, different between bands."""
    parts = signatures.reshape(len(signatures), BANDS, ROWS).astype(np.uint64)
    with np.errstate(over="ignore"):
        values = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(parts), 1))
        for i in range(ROWS):
            values = mix(values + parts[:, :, i])
    return values.view(np.int64)


def _profiles(words: int):
    a, b = universal_hashes(BANDS * ROWS)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sizes, prints, signatures = [], [], []
            for s in shingle_sets(batch.column("text"), words):
                sizes.append(len(s))
                prints.append(xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None)
                signatures.append(minima(s, a, b))
            bands = pa.array(band_values(np.array(signatures)).ravel())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()),
                 pa.ListArray.from_arrays(np.arange(0, len(bands) + 1, BANDS, dtype=np.int32), bands)],
                names=["doc_id", "n_shingles", "fingerprint", "bands"])
    return run


def _sets(words: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = pa.array([s.tobytes() for s in shingle_sets(batch.column("text"), words)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sets], names=["doc_id", "shingles"])
    return run


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Whether 100 * intersection >= percent * union, for all pairs of sets."""
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    _, codes, df = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = df[codes] > 1
    column, row = (np.cumsum(df > 1) - 1)[codes[shared]], row[shared]
    common = np.zeros((len(sets), len(sets)), np.int64)
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, MATRIX_COLUMNS):
        a, b = np.searchsorted(column, [start, start + MATRIX_COLUMNS])
        block = np.zeros((len(sets), min(MATRIX_COLUMNS, int(column[-1]) + 1 - start)), np.float32)
        block[row[a:b], column[a:b] - start] = 1
        common += (block @ block.T).astype(np.int64)
    return 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)


def spanning_links(ids: np.ndarray, near: np.ndarray) -> list[tuple[int, int]]:
    """As few pairs of ids as connect what the symmetric matrix ``near`` connects."""
    links, waiting = [], np.ones(len(ids), bool)
    for start in range(len(ids)):
        queue = [start] if waiting[start] else []
        waiting[start] = False
        while queue:
            i = queue.pop()
            found = np.flatnonzero(near[i] & waiting)
            waiting[found] = False
            links += [(int(ids[i]), int(ids[j])) for j in found]
            queue += found.tolist()
    return links


def _cell_links(percent: int):
    def run(cell: pd.DataFrame) -> pd.DataFrame:
        near = linked([np.frombuffer(s, np.uint64) for s in cell["shingles"]], percent)
        return pd.DataFrame(spanning_links(cell["doc_id"].to_numpy(), near), columns=["src", "dst"])
    return run


def _cells(first: DataFrame) -> DataFrame:
    """(cell, part_a, part_b, doc_id): the documents to compare with each other."""
    bands = first.select("doc_id", F.explode("bands").alias("band"))
    pivots = (bands.groupBy("band").agg(F.min("doc_id").alias("cell"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    members = stored(bands.join(pivots, "band").select("cell", "doc_id").distinct(), "members")
    sizes = (members.groupBy("cell").count()
             .select("cell", F.ceil(F.col("count") / CELL_BLOCK).alias("parts")))
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts"))
    return (members.join(stored(sizes, "cell_sizes"), "cell").withColumn("part", part)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .select("cell", F.least("part", "other").alias("part_a"),
                    F.greatest("part", "other").alias("part_b"), "doc_id"))


def near_duplicate_groups(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have 100 * intersection >= percent * union.

    Takes ``doc_id`` and ``text`` and ignores other columns. Returns per document doc_id, n_shingles,
    component_id (the smallest doc_id reachable through links) and kept (it is that document).
    Documents with a null text or no words link with nothing. A repeated doc_id gives repeated rows;
    a document with a null id is left out.
    """
    docs = documents.select("doc_id", "text").where("doc_id IS NOT NULL")
    profiles = stored(docs.mapInArrow(
        _profiles(words), "doc_id long, n_shingles long, fingerprint binary, bands array<long>"), "profiles")
    # Equal sets are one class, compared once through its first document.
    classes = stored(profiles.where("fingerprint IS NOT NULL").groupBy("fingerprint")
                     .agg(F.min_by("bands", "doc_id").alias("bands"), F.min("doc_id").alias("doc_id")),
                     "classes")
    cells = stored(_cells(classes), "cells")
    # A few other documents pass this filter too; they drop out when the sets meet the cells.
    sets = most_of(docs, cells.select("doc_id").distinct(), "doc_id").mapInArrow(
        _sets(words), "doc_id long, shingles binary")
    links = (cells.join(sets.dropDuplicates(["doc_id"]), "doc_id").groupBy("cell", "part_a", "part_b")
             .applyInPandas(_cell_links(percent), "src long, dst long"))
    found = connected_components(links).withColumnRenamed("id", "first_id")
    component = F.coalesce("component_id", "first_id", "doc_id")
    return (profiles.select("doc_id", "n_shingles", "fingerprint")
            .join(classes.select("fingerprint", F.col("doc_id").alias("first_id")), "fingerprint", "left")
            .join(found, "first_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    (F.col("doc_id") == component).alias("kept")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole document table on four-word shingles."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), words=4)
