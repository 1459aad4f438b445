"""Counting quotient filters that lose nothing: compact sorted tables of 64-bit keys with counters.

An invertible permutation spreads the keys evenly. The first bits of a permuted key say which range of
keys, and so which filter, it belongs to; the next ones are its quotient, kept as the lengths of runs; all
other bits are kept as the remainder. So a filter holds its keys exactly, in about two bits each beside
their remainders, and filters of the same range merge like sorted lists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from hirelens.llm.texts import mix

# The inverses modulo 2**64 of the two multipliers that ``mix`` uses.
_BACK = (np.uint64(pow(0x94D049BB133111EB, -1, 1 << 64)), np.uint64(pow(0xBF58476D1CE4E5B9, -1, 1 << 64)))
# Counters are bytes; larger ones follow apart.
_LARGE = 255
# Keys merged at a time, about.
MERGED_KEYS = 1 << 18

permute = mix


def restore(x: np.ndarray) -> np.ndarray:
    """The keys that ``permute`` turned into ``x``."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(31)) ^ (x >> np.uint64(62))) * _BACK[0]
        x = (x ^ (x >> np.uint64(27)) ^ (x >> np.uint64(54))) * _BACK[1]
        return x ^ (x >> np.uint64(30)) ^ (x >> np.uint64(60))


def _widths(size: int, range_bits: int) -> tuple[int, int]:
    """(bits of the quotient, bytes of the remainder) of a filter of ``size`` keys."""
    left = 64 - range_bits
    remainder = min(left, -(-(left - size.bit_length() + 1) // 8) * 8)
    return left - remainder, -(-remainder // 8)


def _remainder_mask(quotient: int, range_bits: int) -> np.uint64:
    return np.uint64((1 << (64 - range_bits - quotient)) - 1)


def write_filter(keys: np.ndarray, counts: np.ndarray, range_bits: int) -> bytes:
    """The filter of sorted permuted keys that share their first ``range_bits`` bits."""
    quotient, width = _widths(len(keys), range_bits)
    shift = np.uint64(64 - range_bits - quotient)
    runs = (keys >> shift).astype(np.int64) & ((1 << quotient) - 1) if quotient else np.zeros(len(keys), np.int64)
    marks = np.zeros(len(keys) + (1 << quotient), np.uint8)
    marks[np.arange(len(keys)) + runs] = 1
    rest = (keys & _remainder_mask(quotient, range_bits)).view(np.uint8).reshape(-1, 8)[:, :width]
    return b"".join([np.int64(len(keys)).tobytes(), np.packbits(marks).tobytes(), rest.tobytes(),
                     np.minimum(counts, _LARGE).astype(np.uint8).tobytes(), counts[counts >= _LARGE].astype(np.int64).tobytes()])


def read_filter(data: bytes, part: int, range_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(sorted permuted keys, counts) of the filter of range ``part``."""
    size = int(np.frombuffer(data, np.int64, 1)[0])
    quotient, width = _widths(size, range_bits)
    places, at = size + (1 << quotient), 8
    marks = np.unpackbits(np.frombuffer(data, np.uint8, -(-places // 8), at), count=places)
    runs = (np.flatnonzero(marks) - np.arange(size)).astype(np.uint64)
    at += -(-places // 8)
    rest = np.zeros((size, 8), np.uint8)
    rest[:, :width] = np.frombuffer(data, np.uint8, size * width, at).reshape(-1, width)
    at += size * width
    counts = np.frombuffer(data, np.uint8, size, at).astype(np.int64)
    counts[counts == _LARGE] = np.frombuffer(data[at + size:], np.int64)
    shift = 64 - range_bits - quotient
    keys = rest.view(np.uint64).ravel()
    if quotient:
        keys = keys | runs << np.uint64(shift)
    return (keys | np.uint64(part << (64 - range_bits)) if range_bits else keys), counts


def merge_filters(filters: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(distinct keys, summed counts, place among them of every key, filter after filter)."""
    keys = np.concatenate([f[0] for f in filters])
    order = np.argsort(keys, kind="stable")
    fresh = np.ones(len(keys), bool)
    fresh[1:] = keys[order[1:]] != keys[order[:-1]]
    place = np.empty(len(keys), np.int64)
    place[order] = np.cumsum(fresh) - 1
    distinct = keys[order[fresh]]
    return distinct, np.bincount(place, np.concatenate([f[1] for f in filters]), len(distinct)).astype(np.int64), place


def merge_in_runs(filters: list[tuple[np.ndarray, np.ndarray]], part: int, range_bits: int,
                  most: int = MERGED_KEYS) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
    """Merge all filters of range ``part``, one run of about ``most`` keys after another in ascending order.

    Merging takes several times the room of the keys, so only a run at a time gets it. Yields (distinct keys,
    summed counts, for each filter the places among them of its own keys).
    """
    more = min((sum(len(k) for k, _ in filters) // most).bit_length(), 64 - range_bits)
    limits = np.array([(part << more) + i << (64 - range_bits - more) for i in range(1, 1 << more)], np.uint64)
    cuts = [np.concatenate([[0], np.searchsorted(k, limits), [len(k)]]).astype(np.int64) for k, _ in filters]
    for i in range(1 << more):
        run = [(k[c[i]:c[i + 1]], n[c[i]:c[i + 1]]) for (k, n), c in zip(filters, cuts, strict=True)]
        keys, counts, place = merge_filters(run)
        yield keys, counts, np.split(place, np.cumsum([len(k) for k, _ in run])[:-1])
