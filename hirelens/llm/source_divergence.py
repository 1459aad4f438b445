"""How differently the sources of a language use its terms.

Terms of up to 16 bytes are packed into one or two 64-bit words, which sort like their letters; longer ones are
kept as bytes in tasks of their own. Slices of text send their distinct terms with counts by source, and each
range of terms is radix-sorted and counted in one task. All shares are whole numbers, so results are exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.llm.byte_words import byte_table, word_bytes
from hirelens.llm.exchange import BLOCK_BYTES, range_bits, text_bytes
from hirelens.llm.storage import stored
from hirelens.llm.texts import hash_words, mix, ranges, slices
from hirelens.sources.tables import read_table

# Documents of a language that a term must occur in, terms listed per group, and the unit of shares.
LEAST, MOST, UNIT = 3, 200, 1_000_000_000
# Terms times sources worked on at a time.
CELLS = 1 << 20
_LETTERS = {*range(65, 91), *range(97, 123)}
_TABLE = byte_table(spaces="".join(chr(c) for c in range(128) if c not in _LETTERS))
# Size is the number of packed words of each term, 0 for long terms.
_SENT = "lang string, size int, part int, terms binary, ends binary, docs binary, kinds binary, sources array<string>, " \
        "source binary, n binary"
_KEPT = "lang string, terms array<string>, sources array<string>, term binary, source binary, n binary"


def packed(terms: pa.BinaryArray, words: int) -> np.ndarray:
    """Terms of at most 8 * ``words`` bytes as rows of 64-bit words that sort like the terms; they hold no zero byte."""
    sizes = pc.binary_length(terms).to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(terms), 8 * words), np.uint8)
    letters = np.frombuffer(b"".join(terms.to_pylist()), np.uint8)
    out.reshape(-1)[ranges(np.arange(len(terms)) * 8 * words, sizes)] = letters
    return out.view(">u8").astype(np.uint64)


def unpacked(rows: np.ndarray) -> list[str]:
    """The terms that ``packed`` turned into ``rows``."""
    data, width = rows.astype(">u8").tobytes(), 8 * rows.shape[1]
    return [data[i:i + width].rstrip(b"\0").decode() for i in range(0, len(data), width)]


def radix_order(rows: np.ndarray) -> np.ndarray:
    """The order that sorts rows of 64-bit words, by stable passes over 16 bits each from the last to the first."""
    order = np.arange(len(rows))
    for word in rows.T[::-1]:
        for shift in (0, 16, 32, 48):
            digit = (word >> np.uint64(shift)).astype(np.uint16)
            if len(digit) and (digit != digit[0]).any():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def _parts(rows: np.ndarray, bits: int) -> np.ndarray:
    """The range that each packed term belongs to."""
    key = np.zeros(len(rows), np.uint64)
    for word in rows.T:
        key = mix(key + word)
    return (key >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(rows), np.int64)


def _counted(bits: int):
    """Distinct terms of each slice and language, dealt by size and range."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", BLOCK_BYTES):
            for lang in pc.unique(batch.column("lang")).to_pylist():
                rows = batch.filter(pc.equal(batch.column("lang"), lang))
                words, text, _ = word_bytes(rows.column("text"), _TABLE)
                if not len(words):
                    continue
                coded, source = words.dictionary_encode(), rows.column("source").dictionary_encode()
                terms, names = coded.dictionary, source.dictionary.to_pylist()
                pair, times = np.unique(coded.indices.to_numpy().astype(np.int64) * rows.num_rows + text, return_counts=True)
                term, doc = np.divmod(pair, rows.num_rows)
                docs = np.bincount(term, minlength=len(terms))
                of = term * len(names) + source.indices.to_numpy()[doc]
                order = np.argsort(of, kind="stable")
                of, times = of[order], times[order]
                first = np.flatnonzero(np.append(True, of[1:] != of[:-1]))
                term, place = np.divmod(of[first], len(names))
                yield from _sent(lang, terms, docs, names, term, place, np.add.reduceat(times, first), bits)
    return run


def _sent(lang: str, terms: pa.BinaryArray, docs: np.ndarray, names: list[str], term: np.ndarray, source: np.ndarray,
          n: np.ndarray, bits: int) -> Iterator[pa.RecordBatch]:
    """Rows for the counts ``n`` of (term, source), which are sorted by term."""
    length = pc.binary_length(terms).to_numpy(zero_copy_only=False)
    kinds = np.bincount(term, minlength=len(terms))
    begin = np.cumsum(kinds) - kinds
    for size, of_size in ((1, length <= 8), (2, (length > 8) & (length <= 16)), (0, length > 16)):
        own = np.flatnonzero(of_size)
        some = terms.take(pa.array(own))
        rows = packed(some, size) if size else hash_words(some).reshape(-1, 1)
        part = _parts(rows, bits)
        for p in np.unique(part):
            at = np.flatnonzero(part == p)
            chosen, ends = own[at], b""
            if size:
                data = rows[at].tobytes()
            else:
                texts = some.take(pa.array(at)).to_pylist()
                data, ends = b"".join(texts), np.cumsum([len(t) for t in texts]).tobytes()
            entries = ranges(begin[chosen], kinds[chosen]).astype(np.int64)
            binary = [data, ends, *(x.astype(np.int32).tobytes() for x in (docs[chosen], kinds[chosen]))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang], pa.string()), pa.array([size], pa.int32()), pa.array([p], pa.int32()),
                 *(pa.array([x], pa.binary()) for x in binary), pa.array([names], pa.list_(pa.string())),
                 *(pa.array([x[entries].astype(np.int32).tobytes()], pa.binary()) for x in (source, n))],
                names=["lang", "size", "part", "terms", "ends", "docs", "kinds", "sources", "source", "n"])


def _joined(group: pa.Table, column: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(group[column].to_pylist()), kind)


def _same(group: pa.Table) -> tuple[list[str], np.ndarray]:
    """(distinct terms of the range in order, the one that each sent term is)."""
    size = group["size"][0].as_py()
    if size:
        rows = _joined(group, "terms", np.uint64).reshape(-1, size)
        order = radix_order(rows)
        fresh = np.append(True, (rows[order[1:]] != rows[order[:-1]]).any(axis=1))
        place = np.empty(len(rows), np.int64)
        place[order] = np.cumsum(fresh) - 1
        return unpacked(rows[order[fresh]]), place
    texts = []
    for data, ends in zip(group["terms"].to_pylist(), group["ends"].to_pylist(), strict=True):
        ends = np.frombuffer(ends, np.int64)
        texts += [data[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]
    distinct = sorted(set(texts))
    number = {t: i for i, t in enumerate(distinct)}
    return [t.decode() for t in distinct], np.array([number[t] for t in texts])


def _kept(least: int):
    """Terms of a range in enough documents, with their counts by source."""
    def run(group: pa.Table) -> pa.Table:
        terms, place = _same(group)
        keep = np.bincount(place, _joined(group, "docs", np.int32), len(terms)) >= least
        names = sorted({s for row in group["sources"].to_pylist() for s in row})
        number = {s: i for i, s in enumerate(names)}
        source = [np.array([number[s] for s in row])[np.frombuffer(own, np.int32)]
                  for row, own in zip(group["sources"].to_pylist(), group["source"].to_pylist(), strict=True)]
        term = np.repeat(place, _joined(group, "kinds", np.int32))
        key, at = np.unique(term * len(names) + np.concatenate(source), return_inverse=True)
        n = np.bincount(at, _joined(group, "n", np.int32)).astype(np.int64)
        term, source = np.divmod(key, len(names))
        new, of_kept = np.cumsum(keep) - 1, keep[term]
        binary = lambda x: pa.array([x.astype(np.int64).tobytes()], pa.binary())
        return pa.table({"lang": group["lang"].slice(0, 1), "terms": pa.array([[t for t, k in zip(terms, keep, strict=True) if k]], pa.list_(pa.string())),
                         "sources": pa.array([names], pa.list_(pa.string())), "term": binary(new[term[of_kept]]),
                         "source": binary(source[of_kept]), "n": binary(n[of_kept])})
    return run


def share(count: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """1 + floor(UNIT * (count + 1) / total) for counts below the total, divided in two steps to stay in 64 bits."""
    whole, rest = np.divmod((count + 1) * 32_000, total)
    return 1 + whole * (UNIT // 32_000) + rest * (UNIT // 32_000) // total


def _dense(row: dict) -> Iterator[tuple[list[str], np.ndarray]]:
    """(some terms, their counts by source of the language) over all kept terms of a range."""
    at = np.array([row["names"].index(s) for s in row["sources"]], np.int64)
    term, source, n = (np.frombuffer(row[c], np.int64) for c in ("term", "source", "n"))
    step = max(1, CELLS // len(row["names"]))
    for a in range(0, len(row["terms"]), step):
        own = slice(*np.searchsorted(term, [a, a + step]))
        counts = np.zeros((len(row["terms"][a:a + step]), len(row["names"])), np.int64)
        counts[term[own] - a, at[source[own]]] = n[own]
        yield row["terms"][a:a + step], counts


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _distances(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Summed differences of every source to every other over the terms of each range."""
    for row in _rows(batches):
        names, totals = row["names"], np.array(row["totals"], np.int64) + row["v"]
        sums = np.zeros((len(names), len(names)), np.int64)
        for _, counts in _dense(row):
            p = share(counts, totals)
            for g in range(len(names)):
                sums[g] += ((p[:, g:g + 1] - p) ** 2 // p).sum(axis=0)
        for g, name in enumerate(names):
            yield pa.RecordBatch.from_arrays([pa.array([row["lang"]] * len(names), pa.string()), pa.array([name] * len(names), pa.string()),
                                              pa.array(names, pa.string()), pa.array(sums[g])], names=["lang", "source", "item", "value"])


def _marking(most: int):
    """The terms that each source uses more than its language, the first ``most`` and any equal to the last."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            totals = np.array(row["totals"], np.int64)
            for terms, counts in _dense(row):
                p, q = share(counts, totals + row["v"]), share(counts.sum(axis=1), totals.sum() + row["v"])
                for g, name in enumerate(row["names"]):
                    at = np.flatnonzero((counts[:, g] > 0) & (p[:, g] > q))
                    value = (p[at, g] - q[at]) ** 2 // q[at]
                    if len(at) > most:
                        best = value >= np.partition(value, -most)[-most]
                        at, value = at[best], value[best]
                    yield pa.RecordBatch.from_arrays([pa.array([row["lang"]] * len(at), pa.string()), pa.array([name] * len(at), pa.string()),
                                                      pa.array([terms[i] for i in at], pa.string()), pa.array(value)],
                                                     names=["lang", "source", "item", "value"])
    return run


def source_divergence(documents: DataFrame, least: int = LEAST, most: int = MOST) -> DataFrame:
    """Compare the sources of each language in (text, lang, source) by the terms they use.

    Terms are runs of ASCII letters and all characters beyond ASCII, lower-cased in A-Z; those in at least
    ``least`` documents of a language count. A source's share of a term is a whole number of billionths, smoothed
    by one occurrence of every term; shares p and q differ by (p - q)**2 / q, rounded down. Returns lang, source,
    part, item, value and rank: for part ``pair`` every other source with the differences summed over all terms,
    for part ``term`` the ``most`` terms that the source uses more than the whole language does. Equal values are
    ranked by item. Nulls count as empty texts; repeated rows count again. Other columns are ignored.
    """
    texts = documents.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")))
    bits = range_bits(text_bytes(texts))
    kept = stored(texts.mapInArrow(_counted(bits), _SENT).groupBy("lang", "size", "part")
                  .applyInArrow(_kept(least), _KEPT), "kept_terms")
    totals = (kept.mapInArrow(_totals, "lang string, source string, n long").groupBy("lang", "source").agg(F.sum("n").alias("n")))
    groups = stored(texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").fillna(0, ["n"]), "source_groups")
    # One name and number per source of a language; the result itself has a row for each pair of them.
    shape = F.broadcast(groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "n"))).alias("s"))
                        .join(kept.groupBy("lang").agg(F.sum(F.size("terms")).alias("v")), "lang")
                        .select("lang", "v", F.col("s.source").alias("names"), F.col("s.n").alias("totals")))
    shaped = kept.where("size(terms) > 0").join(shape, "lang")
    row = "lang string, source string, item string, value long"
    sums = shaped.mapInArrow(_distances, row).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = (groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang")
             .where("source <> item").join(sums, ["lang", "source", "item"], "left").fillna(0, ["value"]))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value",
                                            F.row_number().over(by_value).alias("rank"))
    return ranked(pairs, "pair").unionByName(ranked(shaped.mapInArrow(_marking(most), row), "term").where(F.col("rank") <= most))


def _totals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of kept terms by source."""
    for row in _rows(batches):
        n = np.bincount(np.frombuffer(row["source"], np.int64), np.frombuffer(row["n"], np.int64), len(row["sources"]))
        yield pa.RecordBatch.from_pandas(pd.DataFrame({"lang": row["lang"], "source": row["sources"], "n": n.astype(np.int64)}),
                                         preserve_index=False)


def document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergence of the sources of the whole document table."""
    return source_divergence(read_table(spark, data_dir, "documents", ["text", "lang", "source"]))
