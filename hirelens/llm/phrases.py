"""Words that belong together: phrases of two to four words, scored by how rarely their parts stand apart.

Blocks of text number their frequent words, then the frequent pairs of these, and then count longer phrases
made of frequent pairs only; no other phrase can be frequent. Packed numbers are counted in quotient filters,
one for each block and range of keys, which merge across all blocks without losing a count.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.llm.byte_words import byte_table, split_bytes
from hirelens.llm.exchange import (BLOCK_BYTES, QUESTION, answered, cut, questions, range_bits, replies, stored_blocks,
                                   text_bytes, with_replies)
from hirelens.llm.quotient_filters import merge_in_runs, permute, read_filter, restore, write_filter
from hirelens.llm.storage import stored
from hirelens.llm.texts import hash_words, slices
from hirelens.sources.tables import read_table

# Occurrences a phrase needs, and the phrases returned per language.
LEAST, MOST = 30, 2000
# A phrase is dropped for a longer one that occurs at least this share of its times.
COVERED = 80
UNKNOWN = "und"
PAUSES = ".,;:!?\n\x0b\x0c\r"
_TABLE = byte_table(spaces=" \t", breaks=PAUSES)
_BLOCK = "block long, lang string, n long, codes binary, words binary, ends binary"
_NUMBERED = "block long, lang string, codes binary, ids binary, counts binary, words binary, ends binary"


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each slice and language: coded words with -1 between pieces, and the distinct words."""
    i = TaskContext.get().partitionId() << 24
    for batch in slices(batches, "text", BLOCK_BYTES):
        for lang in pc.unique(batch.column("lang")).to_pylist():
            texts = batch.filter(pc.equal(batch.column("lang"), lang)).column("text")
            words, codes, first = split_bytes(texts, _TABLE)
            size, codes = len(codes), np.insert(codes, np.flatnonzero(first), -1).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array([i]), pa.array([lang], pa.string()), pa.array([size]), pa.array([codes.tobytes()]),
                 *map(pa.array, _joined(words))], names=["block", "lang", "n", "codes", "words", "ends"])
            i += 1


def _joined(words: pa.BinaryArray) -> tuple[list[bytes], list[bytes]]:
    """All words in a row, and where each ends."""
    ends = np.cumsum(pc.binary_length(words).to_numpy(zero_copy_only=False))
    return [b"".join(words.to_pylist())], [ends.astype(np.int32).tobytes()]


def _array(table: pa.Table | pa.RecordBatch, column: str, kind: type = np.int32, row: int = 0) -> np.ndarray:
    return np.frombuffer(table.column(column)[row].as_buffer(), kind)


def _words(table: pa.Table | pa.RecordBatch, row: int = 0) -> pa.BinaryArray:
    """The distinct words of a block."""
    ends = np.concatenate([[0], _array(table, "ends", row=row)]).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(ends) - 1,
                                       [None, pa.py_buffer(ends.tobytes()), table.column("words")[row].as_buffer()])


def _word_keys(lang: str, words: pa.BinaryArray) -> np.ndarray:
    """A key for each word of a language, the same in every block.

    Words are permuted apart from the language, so that "es" in "de" differs from "de" in "es".
    """
    return permute(permute(hash_words(words)) + hash_words(pa.array([lang]))[0])


def _filters(keys: np.ndarray, counts: np.ndarray, bits: int) -> list[tuple[int, bytes]]:
    return [(part, write_filter(keys[at], counts[at], bits)) for part, at in cut(keys, bits)]


def _ask_words(bits: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                codes = _array(batch, "codes", row=row)
                keys = _word_keys(batch.column("lang")[row].as_py(), _words(batch, row))
                counts = np.bincount(codes[codes >= 0], minlength=len(keys))
                order = np.argsort(keys)
                yield questions(batch.column("block")[row].as_py(), _filters(keys[order], counts[order], bits))
    return run


def _numbers(least: int, bits: int):
    """Number the frequent keys of a range from 1; the first block that asks for one gets it negated.

    The range is the last part of a number, so that numbers of different ranges differ. Rare keys get 0. The
    counts of the negated ones follow in the same order.
    """
    def answer(part: int, asked: list[bytes]) -> list[bytes]:
        filters, seen = [read_filter(q, part, bits) for q in asked], 0
        numbers, named = [[] for _ in asked], [[] for _ in asked]
        for keys, counts, places in merge_in_runs(filters, part, bits):
            frequent = counts >= least
            number = np.where(frequent, (seen + np.cumsum(frequent) << bits) + part, 0)
            if number.max(initial=0) >= 1 << 31:
                raise OverflowError("too many frequent phrases for 31-bit numbers; ask for more occurrences")
            seen += int(frequent.sum())
            fresh = frequent  # frequent keys that no block has asked for yet
            for block, place in enumerate(places):
                own = fresh[place]
                numbers[block].append(np.where(own, -number[place], number[place]).astype(np.int32).tobytes())
                named[block].append(counts[place[own]].astype(np.int64).tobytes())
                fresh[place] = False
        return [b"".join([np.int64(len(keys)).tobytes(), *numbers[i], *named[i]]) for i, (keys, _) in enumerate(filters)]
    return answer


def _numbered(answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """(number of each key that a block asked for, counts of the negated ones)."""
    numbers, counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
    for data in replies(answers):
        size = int(np.frombuffer(data, np.int64, 1)[0])
        numbers.append(np.frombuffer(data, np.int32, size, 8))
        counts.append(np.frombuffer(data[8 + 4 * size:], np.int64))
    return np.concatenate(numbers).astype(np.int64), np.concatenate(counts)


def _number_words(block: pa.Table, answers: pa.Table) -> pa.Table:
    """Write the numbers of frequent words in place of codes, 0 for others and breaks."""
    words = _words(block)
    order, number = np.argsort(_word_keys(block["lang"][0].as_py(), words)), np.zeros(len(words) + 1, np.int64)
    number[order], count = _numbered(answers)
    own = order[number[order] < 0]  # words that this block names for all
    named = words.take(pa.array(own))
    codes = np.abs(number)[_array(block, "codes")]
    codes = codes[np.append(True, (codes[1:] > 0) | (codes[:-1] > 0))] if len(codes) else codes
    binary = lambda x: pa.array([x], pa.binary())
    return pa.table({"block": block["block"], "lang": block["lang"], "codes": binary(codes.astype(np.int32).tobytes()),
                     "ids": binary((-number[own]).tobytes()), "counts": binary(count.tobytes()),
                     **dict(zip(("words", "ends"), map(pa.array, _joined(named)), strict=True))})


def _pairs(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(places where two numbered words follow each other, packed and permuted pairs)."""
    at = np.flatnonzero((codes[:-1] > 0) & (codes[1:] > 0))
    return at, permute(codes[at].astype(np.uint64) << np.uint64(32) | codes[at + 1].astype(np.uint64))


def _ask_pairs(bits: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                keys, counts = np.unique(_pairs(_array(batch, "codes", row=row))[1], return_counts=True)
                yield questions(batch.column("block")[row].as_py(), _filters(keys, counts, bits))
    return run


def _ask_longer(bits: int):
    """Count phrases of three and four words whose pairs are all frequent, as two numbered pairs each.

    Those of three words come in ranges 2 * r, those of four in 2 * r + 1. Pairs that the block is to name
    for all come with range -1.
    """
    def use(block: pa.Table, answers: pa.Table) -> pa.Table:
        at, pairs = _pairs(_array(block, "codes"))
        keys, place = np.unique(pairs, return_inverse=True)
        number, count = _numbered(answers)
        own = number < 0
        named = np.column_stack([restore(keys[own]).astype(np.int64), -number[own], count])
        pair = np.zeros(len(_array(block, "codes")) + 3, np.uint64)
        pair[at] = np.abs(number)[place].astype(np.uint64)
        parts = [(-1, named.tobytes())]
        for more in (1, 2):
            whole = np.flatnonzero(np.all([pair[i:len(pair) - 2 + i] > 0 for i in range(more + 1)], axis=0))
            packed, counts = np.unique(permute(pair[whole] << np.uint64(32) | pair[whole + more]), return_counts=True)
            parts += [(2 * part + more - 1, data) for part, data in _filters(packed, counts, bits)]
        return pa.Table.from_batches([questions(block["block"][0].as_py(), parts)])
    return use


def _merged(least: int, bits: int):
    def run(group: pa.Table) -> pa.Table:
        part = group["part"][0].as_py()
        filters = [read_filter(q, part // 2, bits) for q in group["question"].to_pylist()]
        frequent = [(keys[counts >= least], counts[counts >= least]) for keys, counts, _ in merge_in_runs(filters, part // 2, bits)]
        keys, counts = map(np.concatenate, zip(*frequent, strict=True))
        return pa.table({"size": pa.array(np.full(len(keys), 3 + part % 2)), "key": restore(keys).view(np.int64), "n": counts})
    return run


def _named(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            words = _words(batch, row)
            yield pa.RecordBatch.from_arrays(
                [pa.array([batch.column("lang")[row].as_py()] * len(words), pa.string()),
                 pa.array(_array(batch, "ids", np.int64, row)), words.cast(pa.string()),
                 pa.array(_array(batch, "counts", np.int64, row))], names=["lang", "id", "word", "n"])


def _named_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = np.frombuffer(b"".join(batch.column("question").to_pylist()), np.int64).reshape(-1, 3)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in rows.T.copy()], names=["key", "id", "n"])


def frequent_phrases(documents: DataFrame, least: int = LEAST) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Phrases of one to four words with ``least`` occurrences, their words, and all words of each language.

    The columns are lang, ids, n; lang, id, word, n; and lang, n.
    """
    texts = documents.select("text", F.coalesce("lang", F.lit(UNKNOWN)).alias("lang")).where("text IS NOT NULL")
    total = text_bytes(texts)
    bits = range_bits(total)
    blocks = stored_blocks(texts.mapInArrow(_blocks, _BLOCK), "phrase_blocks", total)
    numbers = answered(blocks.select("block", "lang", "codes", "words", "ends").mapInArrow(_ask_words(bits), QUESTION),
                       _numbers(least, bits))
    numbered = stored_blocks(with_replies(blocks, numbers, _number_words, _NUMBERED), "numbered_blocks", total)
    words = stored(numbered.select("lang", "ids", "counts", "words", "ends").mapInArrow(
        _named, "lang string, id long, word string, n long"), "frequent_words")
    codes = numbered.select("block", "codes")
    pairs = answered(codes.mapInArrow(_ask_pairs(bits), QUESTION), _numbers(least, bits))
    counted = stored(with_replies(codes, pairs, _ask_longer(bits), QUESTION), "longer_phrases")
    first, second = F.shiftright("key", 32).alias("a"), F.col("key").bitwiseAND(0xFFFFFFFF).alias("b")
    two = stored(counted.where("part < 0").mapInArrow(_named_pairs, "key long, id long, n long")
                 .select("id", first, second, "n"), "frequent_pairs")
    longer = (counted.where("part >= 0").groupBy("part").applyInArrow(_merged(least, bits), "size long, key long, n long")
              .select("size", first, second, "n"))
    one, other = (two.select(F.col("id").alias(c), F.array("a", "b").alias(f"{c}_ids")) for c in ("a", "b"))
    longer = (longer.join(one, "a").join(other, "b")
              .select(F.when(F.col("size") == 3, F.concat("a_ids", F.slice("b_ids", 2, 1)))
                      .otherwise(F.concat("a_ids", "b_ids")).alias("ids"), "n"))
    phrases = two.select(F.array("a", "b").alias("ids"), "n").unionByName(longer)
    phrases = (phrases.withColumn("id", F.col("ids")[0]).join(words.select("lang", "id"), "id").select("lang", "ids", "n")
               .unionByName(words.select("lang", F.array("id").alias("ids"), "n")))
    return stored(phrases, "frequent_phrases"), words, blocks.groupBy("lang").agg(F.sum("n").alias("n"))


def collocations(documents: DataFrame, least: int = LEAST, most: int = MOST) -> DataFrame:
    """The ``most`` best phrases of two to four words of each language in (text, lang).

    Words are lower-cased in A-Z and split at spaces and tabs; no phrase crosses a line break or one of .,;:!?.
    A phrase occurs a times, and its parts at the cut that scores lowest l and r times; the score is
    2,000,000 a / (l + r), rounded down. A phrase inside a longer one that occurs at least 80 % as often is
    left out. Returns lang, rank, phrase, a, l, r, n (all words of the language) and score. A null language is
    ``und``; null and empty texts hold no words; repeated rows count again. Other columns are ignored.
    """
    found, words, totals = frequent_phrases(documents, least)
    parts = found.select("lang", F.col("ids").alias("part"), F.col("n").alias("times"))
    phrases = found.where("size(ids) > 1")
    cuts = (phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("ids") - 1)))
            .withColumn("head", F.expr("slice(ids, 1, k)")).withColumn("tail", F.expr("slice(ids, k + 1, size(ids) - k)"))
            .join(parts.withColumnsRenamed({"part": "head", "times": "l"}), ["lang", "head"])
            .join(parts.withColumnsRenamed({"part": "tail", "times": "r"}), ["lang", "tail"])
            .withColumn("score", F.expr("cast(n as decimal(19,0)) * 2000000BD div (l + r)")))
    scored = (cuts.groupBy("lang", "ids").agg(F.min(F.struct("score", "k", "l", "r", F.col("n").alias("a"))).alias("s"))
              .select("lang", "ids", "s.*"))
    inside = F.expr("flatten(transform(sequence(2, size(ids) - 1), m -> "
                    "transform(sequence(1, size(ids) - m + 1), i -> slice(ids, i, m))))")
    covered = (phrases.where("size(ids) > 2").select("lang", F.explode(inside).alias("ids"), "n")
               .groupBy("lang", "ids").agg(F.max("n").alias("longer")))
    scored = (scored.join(covered, ["lang", "ids"], "left")
              .where(f"longer IS NULL OR cast(longer as decimal(19,0)) * 100 < cast(a as decimal(19,0)) * {COVERED}"))
    spelled = (scored.select("lang", "ids", F.posexplode("ids").alias("i", "id")).join(words.select("lang", "id", "word"), ["lang", "id"])
               .groupBy("lang", "ids").agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("i", "word"))),
                                                                    lambda x: x["word"]), " ").alias("phrase")))
    ranked = scored.join(spelled, ["lang", "ids"]).withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    for keys in (["lang", "share"], ["lang"]):  # the best of each share first, then the best of these
        best = Window.partitionBy(*keys).orderBy(F.desc("score"), F.desc("a"), "phrase")
        ranked = ranked.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return (ranked.join(totals, "lang")
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best phrases of each language over the whole document table."""
    return collocations(read_table(spark, data_dir, "documents", ["text", "lang"]))
