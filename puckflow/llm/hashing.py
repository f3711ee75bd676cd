"""Vectorised hashing of the words and word shingles in Arrow text columns.

Everything works on the column's UTF-8 bytes, a window at a time, so that
memory stays bounded however long a text is. Hashes depend on the text alone,
never on the process, so they can be compared between tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 1 << 20
#: Text that a task works on at once. Words and hashes of it take some 20 times as much memory.
SLICE_BYTES = 1 << 20
_U = np.uint64
_STEP = _U(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256)
_LOWER[65:91] += 32


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that every input bit moves every output bit."""
    x = x + _U((salt + 1) * int(_STEP) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_BYTE_VALUE = mix(_LOWER.astype(np.uint64), 17)
_CASED_VALUE = mix(np.arange(256, dtype=np.uint64), 17)


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, 0xD6E8FEB86659FD93, np.uint64)]))


_POWERS = _powers(64)
_PLACE = mix(np.arange(64, dtype=np.uint64), 5) | _U(1)


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about `limit` bytes at most;
    a single longer text is a run of its own."""
    offsets = utf8(batch.column(column))[1]
    lo = 0
    while lo < batch.num_rows:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + limit, "right")) - 1)
        yield batch.slice(lo, hi - lo)
        lo = hi


def keyed_texts(docs: DataFrame, id_col: str, text_col: str, whole_rows: bool) -> DataFrame:
    """Rows of `id_col`, or of all columns as the struct `row`, and `text__`."""
    key = F.struct("*").alias("row") if whole_rows else F.col(id_col).cast("bigint").alias(id_col)
    return docs.select(key, F.col(text_col).alias("text__"))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offset at which each row starts; nulls are empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_hashes(texts: pa.Array, cased: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word (a run of bytes other than ASCII white space, with
    A-Z lower-cased unless `cased`), and the position at which each row's words start."""
    global _POWERS
    byte_value = _CASED_VALUE if cased else _BYTE_VALUE
    data, offsets = utf8(texts)
    hashes, places, lo = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    while lo < len(data):
        hi = min(lo + WINDOW, len(data))
        while hi < len(data) and not _SPACE[data[hi]]:
            gap = np.flatnonzero(_SPACE[data[hi : hi + 4096]])
            hi = hi + int(gap[0]) if len(gap) else min(hi + 4096, len(data))
        part = data[lo:hi]
        space = _SPACE[part]
        first = ~space
        first[1:] &= space[:-1]
        rows = offsets[np.searchsorted(offsets, lo) : np.searchsorted(offsets, hi)] - lo
        first[rows] = ~space[rows]
        starts = np.flatnonzero(first)
        if len(starts):
            part, space = part[starts[0] :], space[starts[0] :]
            within = np.arange(len(part)) - np.repeat(starts - starts[0], np.diff(np.append(starts, hi - lo)))
            if (most := int(within.max())) >= len(_POWERS):
                _POWERS = _powers(most)
            value = byte_value[part] * _POWERS[within]
            value[space] = 0
            hashes.append(mix(np.add.reduceat(value, starts - starts[0])))
            places.append(starts + lo)
        lo = hi
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), offsets)


def shingle_sets(texts: pa.Array, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct hashed shingles of `width` words, ascending, and the
    position at which each row's set starts. A row with fewer words has one
    shingle of all of them; a row without words has none."""
    words, at = word_hashes(texts)
    counts = np.diff(at)
    joined = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        joined += words[k : k + len(joined)] * _PLACE[k]
    joined = mix(joined)
    sets = []
    for lo, hi in zip(at[:-1].tolist(), at[1:].tolist()):
        if hi - lo >= width:
            own = np.sort(joined[lo : hi - width + 1])
            sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        elif hi > lo:
            sets.append(mix(np.sum(words[lo:hi] * _PLACE[: hi - lo], keepdims=True), hi - lo))
        else:
            sets.append(words[:0])
    starts = np.concatenate([[0], np.cumsum([len(x) for x in sets])]).astype(np.int64)
    return np.concatenate([words[:0], *sets]), starts
