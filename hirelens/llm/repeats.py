"""Removal of byte strings that occur earlier in the corpus, found by ranks of growing strings.

Of every string of LENGTH bytes, the part with the smallest hash is its anchor, so that equal strings have
equal anchors. All strings around one anchor are first ranked together by the anchor, a string of ANCHOR
bytes. Those whose rank is unique, or whose whole surroundings are those of an earlier one, are settled. Only
the others are ranked again one by one over their full length. In both rounds Spark deals the ranked strings
of all documents to ranges of their hashes, sorts each range and returns the ranks to the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.exchange import (QUESTION, answered, cut, questions, range_bits, replies, stored_blocks,
                                   text_bytes, with_replies)
from hirelens.llm.storage import stored
from hirelens.llm.texts import mix, ranges, slices
from hirelens.sources.tables import read_table

LENGTH, ANCHOR = 100, 40
# Text bytes of a block; its tasks hold several 64-bit numbers for each.
BLOCK_BYTES = 2 << 20
# Different surroundings of one anchor that a block has ranked; with more of them, all go to the second round.
SURROUNDINGS = 64
MANY = np.uint64(0)
LAST = np.iinfo(np.int64).max
# What the first round finds of the strings around an anchor.
NEW, KNOWN, MIXED = 0, 1, 2
_BASE = 0x9E3779B97F4A7C15
_BLOCK = "block long, doc_ids array<long>, offsets binary, data binary, starts binary, counts binary, leads binary"
_OUT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


class Prints:
    """64-bit hashes of any part of ``data``, from sums over all that lies before it."""

    letters = np.random.default_rng(11).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

    def __init__(self, data: np.ndarray):
        if len(self.powers[0]) <= len(data):
            for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
                steps = np.full(len(data) + 1, base, np.uint64)
                steps[0] = 1
                self.powers[i] = np.cumprod(steps)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.letters[data] * self.powers[0][:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.powers[1][start])


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings with one anchor: (start of the first, number of strings, anchor's distance from that start)."""
    places = len(data) - ANCHOR + 1
    inside = np.zeros(len(data) + 1, np.int8)  # whether a string that starts here ends in its own text
    long = np.diff(offsets) >= LENGTH
    np.add.at(inside, offsets[:-1][long], 1)
    np.add.at(inside, offsets[1:][long] - LENGTH + 1, -1)
    start = np.flatnonzero(np.cumsum(inside, dtype=np.int8))
    if not len(start):
        return start, start, start
    at = np.arange(places)
    # The smallest hash of ever wider windows; the place below it makes the first of equal ones smallest.
    least = Prints(data).of(at, at + ANCHOR)
    least &= np.uint64(0xFFFFFFFF << 32)
    least |= at.astype(np.uint64)
    width, whole = 1, LENGTH - ANCHOR + 1
    while width < whole:
        step = min(width, whole - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    anchor = (least[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    fresh = np.append(True, (np.diff(anchor) != 0) | (np.diff(start) != 1))
    first = np.flatnonzero(fresh)
    return start[first], np.diff(np.append(first, len(start))), anchor[first] - start[first]


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for i, batch in enumerate(slices(batches, "text", BLOCK_BYTES)):
        batch = batch.sort_by("doc_id")
        texts = batch.column("text").cast(pa.binary()).fill_null(b"")
        offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts.to_pylist()])]).astype(np.int64)
        data = b"".join(texts.to_pylist())
        runs = anchors(np.frombuffer(data, np.uint8), offsets)
        whole = [pa.array([x], pa.binary()) for x in (offsets.tobytes(), data, *(r.astype(np.int32).tobytes() for r in runs))]
        ids = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column("doc_id"))
        yield pa.RecordBatch.from_arrays([pa.array([(TaskContext.get().partitionId() << 24) + i]), ids, *whole],
                                         names=["block", "doc_ids", "offsets", "data", "starts", "counts", "leads"])


class Block:
    """A stored block with the strings that its texts ask about."""

    def __init__(self, row: dict):
        self.number, self.doc_ids = row["block"], row["doc_ids"]
        self.data, self.offsets = np.frombuffer(row["data"], np.uint8), np.frombuffer(row["offsets"], np.int64)
        self.starts, self.counts, self.leads = (np.frombuffer(row[c], np.int32).astype(np.int64) for c in ("starts", "counts", "leads"))
        self.prints = Prints(self.data)

    def documents(self, starts: np.ndarray) -> np.ndarray:
        """The document of each place; one without an id comes after all others."""
        ids = np.array([LAST if x is None else x for x in self.doc_ids], np.int64)
        return ids[np.searchsorted(self.offsets, starts, side="right") - 1]

    def first_round(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(runs by anchor and surroundings, which of them are new in the block, which are asked)."""
        anchor = self.starts + self.leads
        # Anchors were chosen for their small hashes; mixed again, these spread over all ranges.
        core = mix(self.prints.of(anchor, anchor + ANCHOR) + np.uint64(1))
        around = self.prints.of(self.starts, self.starts + self.counts - 1 + LENGTH)
        around = mix(around + (self.leads << 32 | self.counts).astype(np.uint64)) | np.uint64(1)
        order = np.lexsort((around, core))
        core, around = core[order], around[order]
        other = np.append(True, core[1:] != core[:-1])[:len(core)]
        new = other | np.append(True, around[1:] != around[:-1])[:len(core)]
        group = np.cumsum(other) - 1
        many = np.bincount(group, new)[group] > SURROUNDINGS if len(core) else new
        self.core, self.around = core, np.where(many, MANY, around)
        return order, new, np.where(many, other, new)

    def ask_first(self, bits: int) -> pa.RecordBatch:
        order, _, asked = self.first_round()
        return self._asked(bits, self.core[asked], self.around[asked], self.documents(self.starts[order[asked]]))

    def _asked(self, bits: int, keys: np.ndarray, *more: np.ndarray) -> pa.RecordBatch:
        return questions(self.number, [(part, b"".join([np.int64(at.stop - at.start).tobytes(), *(x[at].tobytes() for x in (keys, *more))]))
                                       for part, at in cut(keys, bits)])

    def after_first(self, answers: pa.Table) -> np.ndarray:
        """State of every run, in reading order."""
        order, new, asked = self.first_round()
        state = np.where(new, MIXED, KNOWN)
        got = np.frombuffer(b"".join(replies(answers)), np.uint8)
        state[asked] = np.where(self.around[asked] == MANY, MIXED, got)
        out = np.empty(len(order), np.int64)
        out[order] = state
        return out

    def second_round(self, state: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(starts of the strings of mixed runs by hash, their hashes, which are new in the block)."""
        mixed = state == MIXED
        start = ranges(self.starts[mixed], self.counts[mixed]).astype(np.int64)
        keys = self.prints.of(start, start + LENGTH)
        order = np.argsort(keys, kind="stable")
        start, keys = start[order], keys[order]
        return start, keys, np.append(True, keys[1:] != keys[:-1])[:len(keys)]

    def ask_second(self, state: np.ndarray, bits: int) -> pa.RecordBatch:
        start, keys, new = self.second_round(state)
        return self._asked(bits, keys[new], self.documents(start[new]))

    def removed(self, state: np.ndarray, answers: pa.Table) -> np.ndarray:
        """Whether each byte lies in a string that occurs earlier."""
        start, _, new = self.second_round(state)
        seen = ~new
        seen[new] = np.frombuffer(b"".join(replies(answers)), np.uint8) == KNOWN
        cover = np.zeros(len(self.data) + 1, np.int64)
        known = state == KNOWN
        for begin, end in ((self.starts[known], self.starts[known] + self.counts[known] - 1 + LENGTH),
                           (start[seen], start[seen] + LENGTH)):
            cover += np.bincount(begin, minlength=len(cover)) - np.bincount(end, minlength=len(cover))
        return np.cumsum(cover)[:-1] > 0

    def result(self, removed: np.ndarray) -> pa.Table:
        begins = removed.copy()
        begins[1:] &= ~removed[:-1]
        edges = self.offsets[:-1][self.offsets[:-1] < self.offsets[1:]]
        begins[edges] = removed[edges]
        sums = [np.diff(np.append(0, np.cumsum(x))[self.offsets]) for x in (removed, begins)]
        kept = [hashlib.sha256(self.data[a:b][~removed[a:b]].tobytes()).hexdigest()
                for a, b in zip(self.offsets[:-1], self.offsets[1:], strict=True)]
        return pa.table({"doc_id": pa.array(self.doc_ids, pa.int64()), "n_bytes": np.diff(self.offsets), "n_removed": sums[0],
                         "n_spans": sums[1], "kept_sha256": kept})


def _read(question: bytes, columns: int) -> list[np.ndarray]:
    size = int(np.frombuffer(question, np.int64, 1)[0])
    return [np.frombuffer(question, np.uint64, size, 8 + 8 * size * i) for i in range(columns)]


def _rank(columns: int):
    """Rank the strings of a range by hash and document, and tell what each one is.

    With ``columns`` of 3, strings are anchors with their surroundings.
    """
    def answer(part: int, asked: list[bytes]) -> list[bytes]:
        each = [_read(q, columns) for q in asked]
        core, *around, doc = (np.concatenate(c) for c in zip(*each, strict=True))
        doc = doc.view(np.int64)
        order = np.lexsort((doc, *around, core))
        other = np.append(True, np.diff(core[order]) != 0)
        state = np.where(other, NEW, KNOWN)
        if around:
            around = around[0][order]
            new = other | np.append(True, np.diff(around) != 0)
            group = np.cumsum(other) - 1
            several = (np.bincount(group, new) + np.bincount(group, around == MANY) > 1)[group]
            state = np.where(new, np.where(several, MIXED, NEW), KNOWN)
        out = np.empty(len(core), np.uint8)
        out[order] = state
        edges = np.cumsum([0, *(len(e[0]) for e in each)])
        return [out[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)]
    return answer


def _ask(bits: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield Block(batch.slice(i, 1).to_pylist()[0]).ask_first(bits)
    return run


def _ask_again(bits: int):
    def use(row: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(row.to_pylist()[0])
        return pa.Table.from_batches([block.ask_second(block.after_first(answers), bits)])
    return use


def _results(row: pa.Table, answers: pa.Table) -> pa.Table:
    block = Block(row.to_pylist()[0])
    first, second = (answers.filter(pc.equal(answers["turn"], turn)) for turn in (1, 2))
    return block.result(block.removed(block.after_first(first), second))


def remove_repeats(documents: DataFrame) -> DataFrame:
    """What stays of each (doc_id, text) without the bytes of strings that occur earlier.

    A string of 100 bytes of UTF-8 is removed where it also starts earlier: in a document of smaller doc_id, or
    earlier in the same one. Strings may overlap and are judged on the texts as given; none crosses two texts.
    Returns doc_id, n_bytes, n_removed, n_spans (maximal runs removed) and kept_sha256 (of the bytes that stay).
    A null or empty text has no bytes. Of rows with the same doc_id any may come first; rows without one come
    last. Other columns are ignored. Strings are told apart by 64-bit hashes.
    """
    texts = documents.select("doc_id", "text")
    total = text_bytes(texts)
    bits = range_bits(total)
    blocks = stored_blocks(texts.mapInArrow(_blocks, _BLOCK), "repeat_blocks", total)
    first = stored(answered(blocks.mapInArrow(_ask(bits), QUESTION), _rank(3)), "first_ranks")
    second = answered(with_replies(blocks, first, _ask_again(bits), QUESTION), _rank(2))
    both = first.withColumn("turn", F.lit(1)).unionByName(second.withColumn("turn", F.lit(2)))
    return with_replies(blocks, both, _results, _OUT)


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated strings of the whole document table."""
    return remove_repeats(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
