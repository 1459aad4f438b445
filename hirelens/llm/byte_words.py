"""Words of UTF-8 texts found by a table of byte classes, for rules that only ASCII characters decide."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

WORD, SPACE, BREAK = 0, 1, 2


def byte_table(spaces: str, breaks: str = "") -> np.ndarray:
    """The class of every byte; those not named belong to words, and so does all beyond ASCII."""
    table = np.zeros(256, np.uint8)
    table[list(spaces.encode())] = SPACE
    table[list(breaks.encode())] = BREAK
    return table


def lower_table() -> np.ndarray:
    """Every byte, A-Z as a-z."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


_LOWER = lower_table()


def word_bytes(texts: pa.Array, table: np.ndarray) -> tuple[pa.BinaryArray, np.ndarray, np.ndarray]:
    """(lower-cased words in reading order, text of each, whether a break or a new text lies before it)."""
    texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return pa.array([], pa.binary()), np.zeros(0, np.int64), np.zeros(0, bool)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    kind = table[data]
    inside = kind == WORD
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    text = np.searchsorted(offsets, starts, side="right") - 1
    piece = np.cumsum(kind == BREAK)[starts] + text
    first = np.ones(len(starts), bool)
    first[1:] = piece[1:] != piece[:-1]
    # Without the bytes between words, each word ends where the next begins.
    at = np.append(np.cumsum(inside)[starts] - 1, inside.sum()).astype(np.int32)
    letters = _LOWER[data[inside]]
    words = pa.BinaryArray.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(at.tobytes()), pa.py_buffer(letters.tobytes())])
    return words, text, first


def split_bytes(texts: pa.Array, table: np.ndarray) -> tuple[pa.BinaryArray, np.ndarray, np.ndarray]:
    """(distinct words, code of each word in reading order, whether a break or a new text lies before it)."""
    words, _, first = word_bytes(texts, table)
    coded = words.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(), first
