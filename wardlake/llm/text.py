"""Shared numpy helpers over the UTF-8 bytes of one text.

White space is the ASCII set (space, tab to carriage return), so byte positions
split words exactly as a character-level split on that set would.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

WHITE_SPACE = b" \t\n\x0b\x0c\r"

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(WHITE_SPACE)] = True

# Words are hashed this many bytes at a time, which bounds memory on very long texts.
_CHUNK_BYTES = 1 << 21
_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def text_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of every text; NULL becomes the empty text."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def per_text(judge: Callable[[bytes], dict], result: DataType) -> Callable[..., Column]:
    """A column function that applies ``judge`` to the bytes of each text, in Arrow batches."""
    def batch(column: pa.Array) -> pa.Array:
        return pa.array([judge(value) for value in text_bytes(column)], type=to_arrow_type(result))
    batch.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(batch, result)


def as_array(data: bytes) -> np.ndarray:
    return np.frombuffer(data, dtype=np.uint8)


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end positions of every run of True."""
    padded = np.zeros(len(mask) + 2, dtype=np.int8)
    padded[1:-1] = mask
    edges = np.flatnonzero(np.diff(padded))
    return edges[::2], edges[1::2]


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte positions of the white-space separated words."""
    return runs(~_IS_SPACE[data])


def mix(keys: np.ndarray) -> np.ndarray:
    """Spreads 64-bit keys over the whole range (the SplitMix64 finaliser)."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def powers(base: np.uint64, count: int) -> np.ndarray:
    """``base`` to the powers 0 .. count-1, modulo 2^64."""
    table = np.full(max(count, 1), base, dtype=np.uint64)
    table[0] = 1
    return np.multiply.accumulate(table)


def _chunks(starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of words that span at most ``_CHUNK_BYTES``, or one word where it is longer."""
    first = 0
    while first < len(starts):
        last = int(np.searchsorted(ends, starts[first] + _CHUNK_BYTES, side="right"))
        last = max(last, first + 1)
        yield first, last
        first = last


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit polynomial hash of each word's bytes."""
    hashes = np.empty(len(starts), dtype=np.uint64)
    for first, last in _chunks(starts, ends):
        begin = starts[first]
        lengths = ends[first:last] - starts[first:last]
        offsets = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        within = np.arange(int(lengths.sum())) - np.repeat(offsets, lengths)
        letters = data[begin + within + np.repeat(starts[first:last] - begin, lengths)].astype(np.uint64)
        weighted = (letters + np.uint64(1)) * powers(_BASE, int(lengths.max()))[within]
        hashes[first:last] = np.add.reduceat(weighted, offsets)
    return mix(hashes)


def ngram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Rolling hash of every ``size`` consecutive word hashes."""
    count = len(words) - size + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    rolled = np.zeros(count, dtype=np.uint64)
    for k in range(size):
        rolled = rolled * _STEP + words[k:k + count]
    return rolled


def repeated(keys: np.ndarray, first_too: bool) -> np.ndarray:
    """Marks the positions whose key occurs more than once, with or without its first place."""
    marks = np.zeros(len(keys), dtype=bool)
    if len(keys) < 2:
        return marks
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    marks[order[1:][same]] = True
    if first_too:
        marks[order[:-1][same]] = True
    return marks


def covered(starts: np.ndarray, size: int, length: int) -> np.ndarray:
    """Marks the words 0 .. length-1 inside any window of ``size`` words that begins at a marked start."""
    steps = np.zeros(length + 1, dtype=np.int64)
    at = np.flatnonzero(starts)
    np.add.at(steps, at, 1)
    np.add.at(steps, at + size, -1)
    return np.cumsum(steps[:length]) > 0
