"""Licence wording in documents.

Overlapping windows of a text are compared with windows of all templates through bands of minima;
templates that share a band are then checked for how many of their shingles the text contains.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from hirelens.llm.license_texts import LICENSES
from hirelens.llm.near_duplicates import universal_hashes
from hirelens.llm.texts import distinct_words, hash_words, mix, slices
from hirelens.sources.tables import read_table

WORDS = 5
CONTAINMENT = 0.8
# Shingles per window: one for short notices, more for longer wording, whose windows overlap by half.
# Two windows at similarity 0.7 share none of the bands with probability (1 - 0.7**2)**8 = 0.5 %,
# and longer wording has many windows.
SHORT, LONG = 1, 8
BANDS, ROWS = 8, 2
EDGES = ".,;:!?\"'()[]{}<>|#$%&*_~=+/\\-–—…“”„‘’«»"


def shingles(texts: pa.Array, words: int = WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(shingle value at every place, first place of each text, number of its shingles)."""
    distinct, codes, offsets = distinct_words(texts)
    own = hash_words(pc.utf8_trim(distinct, EDGES))[codes] if len(codes) else np.zeros(0, np.uint64)
    rolled = np.zeros(max(0, len(own) - words + 1), np.uint64)
    with np.errstate(over="ignore"):
        for i in range(words):
            rolled = mix(rolled + own[i:i + len(rolled)])
    return rolled, offsets[:-1], np.maximum(np.diff(offsets) - words + 1, 0)


def window_bands(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Band values of the windows of LONG shingles that begin at ``starts``."""
    a, b = universal_hashes(BANDS * ROWS, seed=3)
    short = (values >> np.uint64(32)).astype(np.uint32)
    out = np.zeros((BANDS, len(starts)), np.uint64)
    for i in range(BANDS * ROWS):
        hashed = a[i] * short + b[i]
        least = hashed[starts]
        for j in range(1, LONG):
            np.minimum(least, hashed[starts + j], out=least)
        with np.errstate(over="ignore"):
            out[i // ROWS] = mix(out[i // ROWS] + least + np.uint64(i // ROWS + 1))
    return out


class Templates:
    """Shingle sets of the licence wordings and the windows that lead to them."""

    def __init__(self, licenses: dict[str, list[str]]):
        self.names = [name for name, texts in licenses.items() for _ in texts]
        values, first, count = shingles(pa.array([t for texts in licenses.values() for t in texts], pa.string()))
        self.sets = [np.unique(values[a:a + n]) for a, n in zip(first, count, strict=True)]
        short, long = [], []
        for i, (a, n) in enumerate(zip(first, count, strict=True)):
            if 0 < n < 2 * LONG:
                short += [(v, i) for v in self.sets[i]]
            elif n:
                long += [(v, i) for v in window_bands(values, np.arange(a, a + n - LONG + 1)).ravel()]
        self.short, self.long = (self._index(x) for x in (short, long))

    def contained(self, own: np.ndarray, near: list[int]) -> list[tuple[str, float]]:
        """(licence, containment) of the templates in ``near`` that the shingles ``own`` contain.

        Wordings of different licences can differ in a version number alone, so a licence counts only if the
        text also has most of the shingles that tell it from those found before it.
        """
        found = {t: np.isin(self.sets[t], own) for t in near}
        best, known = {}, {}
        for t in sorted(near, key=lambda t: (-found[t].mean(), -len(found[t]), t)):
            name, share = self.names[t], found[t].mean()
            others = [s for other, s in known.items() if other != name]
            telling = ~np.isin(self.sets[t], np.concatenate(others)) if others else np.ones(len(found[t]), bool)
            if share >= CONTAINMENT and telling.any() and found[t][telling].mean() > 0.5:
                best.setdefault(name, float(share))
                known[name] = np.union1d(known.get(name, self.sets[t]), self.sets[t])
        return sorted(best.items())

    @staticmethod
    def _index(pairs: list[tuple[int, int]]) -> tuple[np.ndarray, list[list[int]]]:
        by: dict[int, set] = {}
        for value, template in pairs:
            by.setdefault(int(value), set()).add(template)
        keys = sorted(by)
        return np.array(keys, np.uint64), [sorted(by[k]) for k in keys]


def _hits(index: tuple[np.ndarray, list[list[int]]], values: np.ndarray) -> Iterator[tuple[int, int]]:
    """(position in ``values``, template) of each value in the index."""
    keys, templates = index
    if len(keys) and len(values):
        at = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
        for i in np.flatnonzero(keys[at] == values):
            for template in templates[at[i]]:
                yield int(i), template


def _scanned(licenses: dict[str, list[str]]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = Templates(licenses)
        for batch in slices(batches, "text"):
            values, first, count = shingles(batch.column("text"))
            text = lambda place: int(np.searchsorted(first, place, side="right")) - 1
            found = {(text(i), t) for i, t in _hits(templates.short, values)}
            starts = np.arange(0, max(0, len(values) - LONG + 1), LONG // 2)
            for band in window_bands(values, starts):
                found |= {(text(starts[i]), t) for i, t in _hits(templates.long, band)}
            by_text: dict[int, list[int]] = {}
            for i, t in found:
                by_text.setdefault(i, []).append(t)
            best = [(i, name, share) for i, near in sorted(by_text.items())
                    for name, share in templates.contained(values[first[i]:first[i] + count[i]], near)]
            ids = batch.column("doc_id")
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array([i for i, _, _ in best], pa.int64())), pa.array([n for _, n, _ in best], pa.string()),
                 pa.array([s for _, _, s in best], pa.float64())], names=["doc_id", "license", "containment"])
    return run


def scan_licenses(documents: DataFrame, licenses: dict[str, list[str]] | None = None) -> DataFrame:
    """(doc_id, license, containment) of each licence whose wording a whole ``text`` contains.

    containment is the largest share of a wording's five-word shingles found in the text, 0.8 or more.
    ``licenses`` maps names to wordings of at least five words; shorter ones are never found. Texts that
    are null or shorter give no row; repeated documents give repeated rows.
    """
    return documents.select("doc_id", "text").mapInArrow(
        _scanned(LICENSES if licenses is None else licenses), "doc_id long, license string, containment double")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or quoted in any document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
