"""Arrow batches of texts as distinct words plus codes, so that per-word work is done once.

Words are runs of anything but ASCII white space, with A-Z lower-cased unless asked otherwise.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Text bytes worked on at a time; a longer single text is still taken whole.
SLICE_BYTES = 4 << 20


def slices(batches: Iterable[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows holding about ``most`` bytes of ``column``."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        run = np.cumsum(sizes, dtype=np.int64) // most
        cuts = np.flatnonzero(np.diff(run)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            if b > a:
                yield batch.slice(a, b - a)
                pa.default_memory_pool().release_unused()


def distinct_words(texts: pa.Array, lower: bool = True) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """(distinct words, code of every word in reading order, offsets of each text's words).

    A null text has no words.
    """
    texts = pc.fill_null(texts, "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    flat = lists.flatten()
    ends = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False), dtype=np.int64)
    real = pc.greater(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
    if not real.all():  # white space at either end of a text leaves an empty piece
        ends = np.concatenate([[0], np.cumsum(real)])[ends]
        flat = flat.filter(pa.array(real))
    del lists
    coded = flat.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(), np.concatenate([[0], ends]).astype(np.int64)


def hash_words(words: pa.StringArray) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    digest = xxhash.xxh3_64_intdigest
    return np.fromiter((digest(w) for w in words.cast(pa.binary()).to_pylist()), np.uint64, len(words))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices start, start + 1, ... of every (start, length) run, one run after another."""
    shift = np.cumsum(lengths) - lengths
    return np.repeat(starts - shift, lengths) + np.arange(int(lengths.sum()))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))
