"""Pack tokenised documents into fixed-length training sequences with little padding.

A document is cut into full sequences and a remainder. Pieces are dealt at random into groups, and
each group is packed by first-fit decreasing, where a tournament tree over the free space of its
sequences finds the first one with room.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from hirelens.llm.storage import stored
from hirelens.llm.texts import distinct_words, ranges, slices
from hirelens.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
# Pieces packed together in one task.
GROUP_PIECES = 16384

# How the tokenizer splits a word, and the words for which lower-casing and splitting here gives
# what its own normaliser and splitter give.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
PLAIN = regex.compile(r"[!-;=?-~À-ÖØ-öø-įĴ-ſ]+")
# Pieces whose ids a worker remembers before it starts anew.
KNOWN_PIECES = 1_000_000


class WordTokenizer:
    """Token ids of whole texts from a BPE tokenizer that never joins text across white space.

    Each distinct word of a batch is looked at once, and the ids of its pieces are remembered.
    """

    def __init__(self, definition: str):
        self.full = Tokenizer.from_str(definition)
        self.inner = Tokenizer.from_str(definition)
        self.inner.normalizer = None
        self.inner.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        suffix = self.inner.model.end_of_word_suffix
        self.ends = np.zeros(self.inner.get_vocab_size(), bool)
        self.ends[[i for piece, i in self.inner.get_vocab().items() if piece.endswith(suffix)]] = True
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.offsets = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self) -> None:
        """Encode the pieces that were met but have no ids yet; the last id of a piece is a word end."""
        new = list(self.known)[len(self.offsets) - 1:]
        if new:
            ids = np.array(self.inner.encode_batch_fast([new], is_pretokenized=True, add_special_tokens=False)[0].ids,
                           np.uint32)
            self.offsets = np.concatenate([self.offsets, len(self.ids) + np.flatnonzero(self.ends[ids]) + 1])
            self.ids = np.concatenate([self.ids, ids])

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all words, offsets of each word)."""
        if len(self.known) > KNOWN_PIECES:
            self._forget()
        known, parts, counts, odd = self.known, [], np.ones(len(words), np.int64), {}
        for i, word in enumerate(words):
            if not word.isascii():
                word = word.lower() if PLAIN.fullmatch(word) else "<"
            if word.isalpha():
                parts.append(known.setdefault(word, len(known)))
            elif "<" in word:
                odd[i] = np.array(self.full.encode(words[i], add_special_tokens=False).ids, np.uint32)
                counts[i] = 0
            else:
                found = (word[:-1], word[-1]) if word[:-1].isalpha() and word[-1] in ".," else PIECE.findall(word)
                parts += [known.setdefault(p, len(known)) for p in found]
                counts[i] = len(found)
        self._learn()
        codes = np.array(parts, np.int64)
        lengths = np.diff(self.offsets)[codes]
        ids = self.ids[ranges(self.offsets[codes], lengths)]
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)])]
        if odd:
            runs = np.split(ids, ends[1:-1])
            for i, own in odd.items():
                runs[i] = own
            ids, ends = np.concatenate(runs), np.concatenate([[0], np.cumsum([len(r) for r in runs])])
        return ids, ends

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The token ids of each text; none for a null one."""
        words, codes, offsets = distinct_words(texts)
        ids, ends = self.encode_words(words.to_pylist())
        lengths = np.diff(ends)
        for a, b in zip(offsets[:-1], offsets[1:], strict=True):
            own = codes[a:b]
            yield ids[ranges(ends[own], lengths[own])] if b > a else ids[:0]


def _pieces(shared: Broadcast, limit: int, end_id: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The broadcast's value outlives a task, so each Python worker builds one tokenizer.
        if "tokenizer" not in shared.value:
            shared.value["tokenizer"] = WordTokenizer(shared.value["definition"])
        tokenizer = shared.value["tokenizer"]
        for batch in slices(batches, "text"):
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), tokenizer.encode(batch.column("text")),
                                   strict=True):
                data = np.append(ids, np.uint32(end_id)).astype("<u4")
                for start in range(0, len(data), limit):
                    part = data[start:start + limit]
                    rows.append((doc_id, start, len(part), zlib.crc32(part.tobytes()), len(data)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])
    return run


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each piece: longest first, each into the first sequence with room."""
    leaves = 1 << max(0, int(len(lengths) - 1).bit_length())
    free = [capacity] * (2 * leaves)  # a node holds the most free space below it
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        need, node = int(lengths[i]), 1
        while node < leaves:
            node *= 2
            if free[node] < need:
                node += 1
        sequence[i], offset[i] = node - leaves, capacity - free[node]
        free[node] -= need
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return sequence, offset


def _packed(capacity: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "start", "ids_crc32"], ignore_index=True)
        sequence, group["offset"] = first_fit_decreasing(group["length"].to_numpy(), capacity)
        group["sequence_id"] = group["pack"] * (1 << 32) + sequence
        return group.drop(columns="pack")
    return run


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS,
                   end_id: int = END_ID) -> DataFrame:
    """Deal all tokens of ``documents`` (doc_id, text) into sequences of at most ``capacity``.

    Each text's ids are followed by ``end_id``; a null or empty text is that id alone. Returns one row
    per piece: doc_id, start (ids of its document before it), length, ids_crc32 (of its ids as
    little-endian 32-bit numbers), doc_tokens, sequence_id and offset in the sequence. Repeated rows
    are packed as often as they occur. The tokenizer file is read on the driver and shipped.
    """
    spark = documents.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = spark.sparkContext.broadcast({"definition": f.read()})
    pieces = stored(documents.select("doc_id", "text").mapInArrow(
        _pieces(shared, capacity, end_id),
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"), "pieces")
    groups = -(-pieces.count() // GROUP_PIECES) or 1
    return (pieces.withColumn("pack", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)))
            .groupBy("pack").applyInPandas(
                _packed(capacity), "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                                   "offset long, sequence_id long"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Packed sequences of the whole document table; the tokenizer folder defaults to TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_table(spark, data_dir, "documents"), os.path.join(folder, TOKENIZER_FILE))
