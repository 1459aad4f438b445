"""Log-probability of texts under a hierarchical Pitman-Yor language model.

Every learned word has a Chinese restaurant for the words that follow it; the first word of a text follows
the end of the one before. The tables of these restaurants are the customers of one restaurant of all words,
whose base is a uniform choice among the learned words and one outcome for any other. Seating is sampled by
Gibbs sweeps, and table counts are averaged over the samples.

The corpus is kept as blocks of documents with coded words. Counts of words and of word pairs grow with the
corpus, so each lies in ranges, one row each with all its numbers packed. Blocks and ranges exchange such packed
numbers: words get their numbers, pairs are counted, pairs report their tables to words between sweeps, and in
the end a block gets back what was learned of its own words and pairs. Words are told apart by 64-bit hashes,
which differ for all words of any real vocabulary.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.exchange import (BLOCK_BYTES, cut, gaps, packed, range_bits, replies, stored_blocks, text_bytes, unpacked,
                                   with_replies)
from hirelens.llm.samples import held_out
from hirelens.llm.storage import stored
from hirelens.llm.texts import distinct_words, hash_words, mix, slices
from hirelens.sources.tables import read_table

# The token after the last word of a text; no word is empty.
END = ""
STRENGTH = 1.0
# Gibbs sweeps, those left out of the averages, and those between two exchanges of table counts.
SWEEPS, BURN_IN, EXCHANGE = 12, 4, 4


def discount_of(once: int, twice: int) -> float:
    """The usual estimate of a restaurant's discount from how many dishes have one or two customers."""
    return min(max(once / (once + 2 * twice), 0.1), 0.95) if once else 0.5


def seat(customers: np.ndarray, base: np.ndarray, others: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables of each dish after its customers left and came in again.

    ``base`` is the parent's probability of the dish and ``others`` the restaurant's tables with other
    dishes. Customers come one by one at first and later in parties of a sixteenth of those seated.
    """
    tables, seated = np.ones(len(customers)), np.ones(len(customers))
    waiting = np.flatnonzero(customers > 1)
    while len(waiting):
        t, n = tables[waiting], seated[waiting]
        party = np.minimum(np.maximum(1, n // 16), customers[waiting] - n)
        new = (STRENGTH + discount * (others[waiting] + t)) * base[waiting]
        tables[waiting] += rng.binomial(party.astype(np.int64), new / (new + n - discount * t))
        seated[waiting] += party
        waiting = waiting[seated[waiting] < customers[waiting]]
    return tables


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each slice of documents: coded words, each text ending with END, and the sorted word hashes."""
    for i, batch in enumerate(slices(batches, "text", BLOCK_BYTES)):
        words, codes, offsets = distinct_words(batch.column("text"))
        codes = np.insert(codes, offsets[1:], len(words))
        sizes, held = np.diff(offsets) + 1, batch.column("held_out")
        ids = hash_words(pa.concat_arrays([words, pa.array([END])]))
        order, place = np.argsort(ids), np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        codes, learned = place[codes], np.repeat(~held.to_numpy(zero_copy_only=False), sizes)
        whole = lambda x: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x)
        yield pa.RecordBatch.from_arrays(
            [pa.array([(TaskContext.get().partitionId() << 24) + i]), whole(batch.column("doc_id")), whole(held),
             pa.array([packed(codes, sizes)]), pa.array([packed(gaps(ids[order]), np.bincount(codes[learned], minlength=len(ids)))])],
            names=["block", "doc_ids", "held_out", "codes", "words"])


_BLOCK = "block long, doc_ids array<long>, held_out array<boolean>, codes binary, words binary"
# What a block, a range of words and a range of pairs tell each other; ``part`` is the sender.
MESSAGE = "block long, part long, answer binary"
# The sender of what a range of words or pairs is to keep itself.
SELF = -1


def _messages(rows: list[tuple[int, int, bytes]]) -> pa.Table:
    block, part, answer = zip(*rows, strict=True) if rows else ([], [], [])
    return pa.table({"block": pa.array(block, pa.int64()), "part": pa.array(part, pa.int64()), "answer": pa.array(answer, pa.binary())})


def _mapped(use: Callable[[pa.RecordBatch], pa.Table]):
    """Apply ``use`` to every row of all batches, one at a time."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                yield from use(batch.slice(row, 1)).to_batches()
    return run


def _value(table: pa.Table | pa.RecordBatch, column: str):
    return table.column(column)[0].as_py()


def _received(answers: pa.Table) -> list[np.ndarray]:
    """Columns of all answers, one sender after another."""
    return [np.concatenate(c) for c in zip(*map(unpacked, replies(answers)), strict=True)]


def _ask_words(bits: int):
    """Deal a block's words and their learned occurrences to ranges of hashes."""
    def use(block: pa.RecordBatch) -> pa.Table:
        steps, counts = unpacked(_value(block, "words"))
        ids = np.cumsum(steps.view(np.uint64))
        return _messages([(part, _value(block, "block"), packed(gaps(ids[at]), counts[at])) for part, at in cut(ids, bits)])
    return use


def _merged(group: pa.Table) -> tuple[list[int], np.ndarray, np.ndarray, list[np.ndarray]]:
    """(blocks that ask, distinct keys, summed counts, places of each block's keys among them)."""
    asked = [unpacked(q) for q in group["answer"].to_pylist()]
    keys, place = np.unique(np.concatenate([np.cumsum(k) for k, _ in asked]), return_inverse=True)
    n = np.bincount(place, np.concatenate([c for _, c in asked]), len(keys)).astype(np.int64)
    return group["part"].to_pylist(), keys, n, np.split(place, np.cumsum([len(k) for k, _ in asked])[:-1])


def _number_words(bits: int):
    """Number the learned words of a range from 1, with the range as last bits; other words get 0."""
    def run(group: pa.Table) -> pa.Table:
        part = _value(group, "block")
        blocks, _, n, places = _merged(group)
        number = np.where(n > 0, (np.cumsum(n > 0) << bits) + part, 0)
        if number.max(initial=0) >= 1 << 31:
            raise OverflowError("too many different words for 31-bit numbers")
        return _messages([(block, part, packed(number[at], n[at])) for block, at in zip(blocks, places, strict=True)]
                         + [(part, SELF, packed(n[n > 0]))])
    return run


def block_pairs(codes: np.ndarray, number: np.ndarray, learned: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(sorted distinct pairs of numbered words, learned occurrences of each, the pair of every token).

    A pair has the number of the word before in its upper half. All pairs with an unknown word are pair 0.
    """
    word = number[codes]
    before = np.append(word[-1:], word[:-1])
    pairs, place = np.unique(np.where((word > 0) & (before > 0), before << 32 | word, 0), return_inverse=True)
    return pairs, np.bincount(place[learned], minlength=len(pairs)), place


def _dealt(pairs: np.ndarray, bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """(range, places of its pairs in ascending order) of all known pairs, spread evenly."""
    known = np.flatnonzero(pairs)
    of = mix(pairs[known].view(np.uint64)) >> np.uint64(64 - bits) if bits else np.zeros(len(known), np.uint64)
    order = np.argsort(of, kind="stable")
    edges = np.flatnonzero(np.diff(of[order], prepend=np.uint64(1 << 63)))
    return ((int(of[at[0]]), known[at]) for at in np.split(order, edges[1:]) if len(at))


def _opened(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(codes, words of each text, whether each word is learned) of a block."""
    codes, sizes = unpacked(_value(block, "codes"))
    return codes, sizes, ~np.repeat(np.array(_value(block, "held_out"), bool), sizes)


def _ask_pairs(bits: int):
    def use(block: pa.Table, answers: pa.Table) -> pa.Table:
        codes, _, learned = _opened(block)
        pairs, own, _ = block_pairs(codes, _received(answers)[0], learned)
        return _messages([(part, _value(block, "block"), packed(gaps(pairs[at]), own[at])) for part, at in _dealt(pairs, bits)])
    return use


def _count_pairs(group: pa.Table) -> pa.Table:
    """Keep the pairs of a range that are learned more than once or that another block asks for.

    Each block is to be told about those of its pairs that are kept: the range notes which, and their places.
    """
    part = _value(group, "block")
    blocks, pairs, n, places = _merged(group)
    kept = (n > 1) | (n > 0) & (np.bincount(np.concatenate(places), minlength=len(pairs)) > 1)
    rank = np.cumsum(kept) - 1
    return _messages([(part, block, packed(np.array([len(at)]), np.packbits(kept[at]), gaps(rank[at[kept[at]]])))
                      for block, at in zip(blocks, places, strict=True)] + [(part, SELF, packed(gaps(pairs[kept]), n[kept]))])


_WORDS = "block long, words binary, n long, types long, customers long, once long, twice long, tables long, guests long, total long"


def _words_row(block: int, n, customers, opened, tables, total, guests) -> pa.Table:
    """The words of a range: occurrences, customers among all words, tables of the own restaurant, tables among all
    words, and sums of tables and customers over the samples."""
    sums = {"n": n.sum(), "types": len(n), "customers": customers.sum(), "once": (customers == 1).sum(),
            "twice": (customers == 2).sum(), "tables": tables.sum(), "guests": guests.sum(), "total": total.sum()}
    return pa.table({"block": [block], "words": pa.array([packed(n, customers, opened, tables, total, guests)], pa.binary()),
                     **{name: pa.array([int(x)], pa.int64()) for name, x in sums.items()}})


def _first_words(row: pa.RecordBatch) -> pa.Table:
    n, = unpacked(_value(row, "answer"))
    return _words_row(_value(row, "block"), n, n, n, np.ones_like(n), np.zeros_like(n), np.zeros_like(n))


_PAIRS = "block long, pairs binary, more long, twice long"


def _pairs_row(block: int, pairs, n, tables, total) -> pa.Table:
    return pa.table({"block": [block], "pairs": pa.array([packed(gaps(pairs), n, tables, total)], pa.binary()),
                     "more": pa.array([int(n[n > 1].sum())], pa.int64()), "twice": pa.array([int((n == 2).sum())], pa.int64())})


def _first_pairs(row: pa.RecordBatch) -> pa.Table:
    steps, n = unpacked(_value(row, "answer"))
    return _pairs_row(_value(row, "block"), np.cumsum(steps), n, np.ones_like(n), np.zeros_like(n))


def _words_of(pairs: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(sorted places of all words in pairs, range first; the word before and the word of each pair among them)."""
    words = np.concatenate([pairs >> 32, pairs & 0xFFFFFFFF])
    words, place = np.unique((words & ((1 << bits) - 1)) << 32 | (words >> bits) - 1, return_inverse=True)
    return words, place[:len(pairs)], place[len(pairs):]


def _report(bits: int, samples: int):
    """Tell ranges of words how many fewer tables than customers their words have, summed over ``samples`` if any."""
    def use(row: pa.RecordBatch) -> pa.Table:
        steps, n, tables, total = unpacked(_value(row, "pairs"))
        again, fewer = n > 1, samples * n - total if samples else n - tables
        words, before, word = _words_of(np.cumsum(steps)[again], bits)
        by_word, by_before = (np.bincount(p, fewer[again], len(words)).astype(np.int64) for p in (word, before))
        edges = np.flatnonzero(np.diff(words >> 32, prepend=-1))
        return _messages([(int(words[at[0]] >> 32), _value(row, "block"), packed(gaps(words[at] & 0xFFFFFFFF), by_word[at], by_before[at]))
                          for at in np.split(np.arange(len(words)), edges[1:]) if len(at)])
    return use


def _with_customers(samples: int, kept: bool):
    """Count customers among all words and tables of each word's restaurant from the reports of all pairs."""
    def use(words: pa.Table, reports: pa.Table) -> pa.Table:
        n, _, _, tables, total, guests = unpacked(_value(words, "words"))
        customers, opened = n * max(samples, 1), n * max(samples, 1)
        for steps, by_word, by_before in map(unpacked, replies(reports)):
            at = np.cumsum(steps)
            customers[at] -= by_word
            opened[at] -= by_before
        return _words_row(_value(words, "block"), n, customers, opened, tables, total, guests + customers if kept else guests)
    return use


def _seat_words(discount: float, types: int, all_tables: int, exchange: int):
    def use(row: pa.RecordBatch) -> pa.Table:
        n, customers, opened, tables, total, guests = unpacked(_value(row, "words"))
        rng = np.random.default_rng([exchange, 0, _value(row, "block")])
        draws = [seat(customers, np.full(len(n), 1 / (types + 1)), all_tables - tables, discount, rng) for _ in range(EXCHANGE)]
        total = total + (np.sum(draws, axis=0).astype(np.int64) if exchange * EXCHANGE >= BURN_IN else 0)
        return _words_row(_value(row, "block"), n, customers, opened, draws[-1].astype(np.int64), total, guests)
    return use


def _tell_pairs(words: pa.Table, reports: pa.Table) -> pa.Table:
    """Answer each range of pairs with customers, tables and opened tables of the words that it reported."""
    _, customers, opened, tables, _, _ = unpacked(_value(words, "words"))
    places = [(sender, np.cumsum(unpacked(report)[0])) for sender, report in
              zip(reports["part"].to_pylist(), reports["answer"].to_pylist(), strict=True)]
    return _messages([(sender, _value(words, "block"), packed(customers[at], tables[at], opened[at])) for sender, at in places])


def _seat_pairs(discount: float, chance: Callable, bits: int, exchange: int):
    def use(row: pa.Table, answers: pa.Table) -> pa.Table:
        steps, n, tables, total = unpacked(_value(row, "pairs"))
        pairs, again, sampled = np.cumsum(steps), n > 1, exchange * EXCHANGE >= BURN_IN
        if again.any():
            _, before, word = _words_of(pairs[again], bits)
            customers, seats, opened = _received(answers)
            rng = np.random.default_rng([exchange, 1, _value(row, "block")])
            base, others = chance(customers, seats)[word], opened[before] - tables[again]
            draws = [seat(n[again], base, others, discount, rng) for _ in range(EXCHANGE)]
            tables[again] = draws[-1]
            total[again] += np.sum(draws, axis=0).astype(np.int64) if sampled else 0
        total[~again] += EXCHANGE if sampled else 0
        return _pairs_row(_value(row, "block"), pairs, n, tables, total)
    return use


def _sums(table: DataFrame, *columns: str) -> list[int]:
    return list(table.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in columns]).first())


def _chance(types: int, discount: float, tables: float, guests: float):
    """Probability of words in the restaurant of all words, given their customers and tables there."""
    floor = (STRENGTH + discount * tables) / (types + 1)
    return lambda customers, seats: (customers - discount * seats + floor) / (STRENGTH + guests)


def _learn(words: DataFrame, pairs: DataFrame, bits: int, total: int) -> tuple[dict, DataFrame, DataFrame]:
    """(totals and discounts, ranges of words, ranges of pairs) after sampling."""
    tokens, types = _sums(words, "n", "types")
    more, twice = _sums(pairs, "more", "twice")
    model = {"tokens": tokens, "types": types, "discount": discount_of(tokens - more, twice)}
    tables = types
    for exchange in range(SWEEPS // EXCHANGE):
        reports = pairs.select("block", "pairs").mapInArrow(_mapped(_report(bits, 0)), MESSAGE)
        words = stored_blocks(with_replies(words, reports, _with_customers(0, exchange * EXCHANGE >= BURN_IN), _WORDS),
                              "word_customers", total)
        guests, once, twice = _sums(words, "customers", "once", "twice")
        discount = discount_of(once, twice)
        words = stored_blocks(words.mapInArrow(_mapped(_seat_words(discount, types, tables, exchange)), _WORDS), "seated_words", total)
        tables, = _sums(words, "tables")
        pairs = stored_blocks(with_replies(pairs, with_replies(words, reports, _tell_pairs, MESSAGE),
                                           _seat_pairs(model["discount"], _chance(types, discount, tables, guests), bits, exchange),
                                           _PAIRS), "seated_pairs", total)
    samples = SWEEPS - BURN_IN
    reports = pairs.select("block", "pairs").mapInArrow(_mapped(_report(bits, samples)), MESSAGE)
    words = stored_blocks(with_replies(words, reports, _with_customers(samples, False), _WORDS), "learned_words", total)
    guests, tables = _sums(words, "guests", "total")
    exchanges = samples // EXCHANGE  # customers are counted once in each
    return model | {"chance": (types, discount, tables / samples, guests / exchanges)}, words, pairs


def _tell_words(bits: int):
    """Tell each block about its words: number, occurrences, and sums over the samples of customers, tables and opened tables."""
    def use(words: pa.Table, asked: pa.Table) -> pa.Table:
        _, _, opened, _, total, guests = (np.append(c, 0) for c in unpacked(_value(words, "words")))
        out = []
        for block, data in zip(asked["part"].to_pylist(), asked["answer"].to_pylist(), strict=True):
            number, n = unpacked(data)
            at = (number >> bits) - 1  # the zero at the end is for unknown words
            at[number == 0] = -1
            out.append((block, _value(words, "block"), packed(number, n, guests[at], total[at], opened[at])))
        return _messages(out)
    return use


def _tell_blocks(pairs: pa.Table, noted: pa.Table) -> pa.Table:
    """Tell each block which of its pairs in this range were kept, their occurrences and tables, summed over the samples."""
    _, n, _, total = unpacked(_value(pairs, "pairs"))
    out = []
    for block, data in zip(noted["part"].to_pylist(), noted["answer"].to_pylist(), strict=True):
        size, kept, steps = unpacked(data)
        at = np.cumsum(steps)
        out.append((block, _value(pairs, "block"), packed(size, kept, n[at], total[at])))
    return _messages(out)


_SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


def _scored(model: dict, bits: int):
    def use(block: pa.Table, known: pa.Table) -> pa.Table:
        of_pairs, samples = known["pairs"], SWEEPS - BURN_IN
        number, n, guests, seats, opened = _received(known.filter(pc.invert(of_pairs)))
        codes, sizes, learned = _opened(block)
        pairs, own, place = block_pairs(codes, number, learned)
        # Pairs that were not kept occur here alone, once at most.
        customers, tables = own.astype(np.float64), own.astype(np.float64)
        for (_, at), data in zip(_dealt(pairs, bits), replies(known.filter(of_pairs)), strict=True):
            size, kept, count, total = unpacked(data)
            at = at[np.unpackbits(kept.astype(np.uint8), count=size[0]).astype(bool)]
            customers[at], tables[at] = count, total / samples
        base = _chance(*model["chance"])(guests * EXCHANGE / samples, seats / samples)
        before, discount = np.append(codes[-1:], codes[:-1]), model["discount"]
        score = np.log10(((customers - discount * tables)[place] + (STRENGTH + discount * opened / samples)[before] * base[codes])
                         / (STRENGTH + n)[before])
        plain = np.log10((n + 0.5) / (model["tokens"] + 0.5 * (model["types"] + 1)))
        starts = np.cumsum(sizes) - sizes
        sums = [np.add.reduceat(v, starts) for v in ((n > 0).astype(np.int64)[codes], plain[codes], score)]
        return pa.table({"doc_id": _value(block, "doc_ids"), "held_out": _value(block, "held_out"), "n_tokens": sizes,
                         "n_known": sums[0], "base_score": sums[1], "score": sums[2]})
    return use


def score_texts(documents: DataFrame) -> DataFrame:
    """Score every whole ``text`` of (doc_id, text, held_out), learning from rows that are not held out.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens seen in learning), train_tokens,
    base_score (log10 under smoothed word frequencies) and score (log10 under the model). A null or empty
    text is an end alone. Repeated rows count and are returned as often as they occur.
    """
    total = text_bytes(documents)
    bits = range_bits(total)
    blocks = stored_blocks(documents.select("doc_id", "text", "held_out").mapInArrow(_blocks, _BLOCK), "text_blocks", total)
    numbered = stored(blocks.select("block", "words").mapInArrow(_mapped(_ask_words(bits)), MESSAGE)
                      .groupBy("block").applyInArrow(_number_words(bits), MESSAGE), "numbered_words")
    own, told = F.col("part") == SELF, F.col("part") != SELF
    texts = blocks.drop("words")
    noted = stored(with_replies(texts.drop("doc_ids"), numbered.where(told), _ask_pairs(bits), MESSAGE)
                   .groupBy("block").applyInArrow(_count_pairs, MESSAGE), "word_pairs")
    model, words, pairs = _learn(stored_blocks(numbered.where(own).mapInArrow(_mapped(_first_words), _WORDS), "words", total),
                                 stored_blocks(noted.where(own).mapInArrow(_mapped(_first_pairs), _PAIRS), "pairs", total), bits, total)
    asked = numbered.where(told).select(F.col("part").alias("block"), F.col("block").alias("part"), "answer")
    known = (with_replies(words, asked, _tell_words(bits), MESSAGE).withColumn("pairs", F.lit(False))
             .union(with_replies(pairs, noted.where(told), _tell_blocks, MESSAGE).withColumn("pairs", F.lit(True))))
    return (with_replies(texts, known, _scored(model, bits), _SCORES)
            .withColumn("train_tokens", F.lit(model["tokens"]).cast("long")))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probabilities of all documents, learned from four fifths of them."""
    return score_texts(read_table(spark, data_dir, "documents", ["doc_id", "text"]).withColumn("held_out", held_out(5, 1)))
