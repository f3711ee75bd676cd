"""Document fingerprints from closed syncmers.

Of all substrings of 19 bytes those are chosen whose smallest 8-byte part, by
hash, is their first or last. The choice depends on the substring alone, so an
edit elsewhere never changes it and equal passages get equal anchors. A
fingerprint has all anchors of a text with their positions, in text order, so
that passages can be found again in texts of any length.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from puckflow.llm.hashing import mix, utf8

INNER = 8
PARTS = 12
LENGTH = INNER + PARTS - 1
_BYTE = mix(np.arange(256, dtype=np.uint64), 23)


def _rolling(data: np.ndarray) -> np.ndarray:
    """A hash of the INNER bytes from each position, by doubling."""
    h, width = _BYTE[data], 1
    while width < INNER:
        h = mix(h[:-width], width) + h[width:]
        width *= 2
    return h


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and 32-bit hashes of the closed syncmers of some bytes."""
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint32)
    h = _rolling(data)
    low = h
    for step in (1, 2, 4, PARTS - 8):
        low = np.minimum(low[: len(low) - step], low[step:])
    n = len(low)
    at = np.flatnonzero((h[:n] == low) | (h[PARTS - 1 :] == low))
    middle = h[at + PARTS // 2]
    return at, (mix(h[at] + mix(middle, 1) + mix(h[at + PARTS - 1], 2), 3) >> np.uint64(32)).astype(np.uint32)


def fingerprints(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Positions (in bytes) and hashes of each text's anchors, in text order. A text too
    short for an anchor has one for all of it; an empty or null text has none."""
    data, offsets = utf8(texts)
    at, hashes = anchors(data)
    lows = np.searchsorted(at, offsets[:-1])
    highs = np.searchsorted(at, np.maximum(offsets[1:] - LENGTH + 1, offsets[:-1]))
    found = []
    for i, (lo, hi) in enumerate(zip(lows.tolist(), highs.tolist())):
        if hi > lo:
            found.append((at[lo:hi] - offsets[i], hashes[lo:hi]))
        else:
            text = data[offsets[i] : offsets[i + 1]]
            whole = np.sum(mix(_BYTE[text] + np.arange(len(text), dtype=np.uint64)), keepdims=True)
            whole = (mix(whole) >> np.uint64(32)).astype(np.uint32)[: len(text)]
            found.append((np.zeros(len(whole), np.int64), whole))
    return found


def _numbered(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes in ascending order, equal ones numbered, and the place of each."""
    order = np.argsort(hashes, kind="stable")
    own, count = hashes[order], np.arange(len(hashes))
    first = np.maximum.accumulate(np.where(np.append(True, own[1:] != own[:-1]), count, 0))
    return own.astype(np.uint64) << np.uint64(32) | (count - first).astype(np.uint64), order


def _longest_rise(places: np.ndarray) -> int:
    """The length of the longest ascending part of a sequence of different numbers."""
    highest = np.maximum.accumulate(places)
    lowest = np.minimum.accumulate(places[::-1])[::-1]
    # What exceeds all before it and is below all after it belongs to every such part.
    sure = (places == highest) & (places == lowest)
    order: list[int] = []
    for x in places[~sure].tolist():
        k = bisect_left(order, x)
        order[k : k + 1] = [x]
    return int(sure.sum()) + len(order)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of anchors that two texts have in common and in the same order, from 0
    to 1, by their hashes in text order. Of repeated anchors the first matches the
    first, the second the second and so on. Two empty texts are alike."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    (own, own_order), (other, other_order) = _numbered(a), _numbered(b)
    _, i, k = np.intersect1d(own, other, assume_unique=True, return_indices=True)
    shared = _longest_rise(other_order[k][np.argsort(own_order[i])])
    return shared / (len(a) + len(b) - shared)


def with_next_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id, text, extra), dealt into ranges of ids and sorted in each. The row
    after each range's last is added to it with `extra` set; after the greatest id
    comes the smallest."""
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    ranges = max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    shares = [k / ranges for k in range(1, ranges)]
    limits = rows.agg(F.percentile_approx("id", shares, 100 * ranges)).first()[0] or []
    limits = sorted(set(limits))
    part = F.size(F.filter(F.array(*map(F.lit, limits)), lambda x: x < F.col("id"))) if limits else F.lit(0)
    rows = rows.withColumn("part", part)
    firsts = [tuple(r) for r in rows.groupBy("part").agg(F.min("id")).orderBy("part").collect()]
    copies = [(key, firsts[k - 1][0]) for k, (_, key) in enumerate(firsts)]
    copies = F.broadcast(spark.createDataFrame(copies, "id bigint, before int"))
    both = F.array(
        F.struct(F.col("part"), F.lit(False).alias("extra")),
        F.struct(F.col("before").alias("part"), F.lit(True).alias("extra")),
    )
    both = rows.join(copies, "id", "left").select("id", "text", F.inline(both)).where("part is not null")
    return both.repartitionById(len(limits) + 1, F.col("part")).sortWithinPartitions("extra", "id", "text")


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every document and a copy whose last quarter is replaced.

    The last floor(n/4) characters give way to as many (or all) from the start of
    the next document by id; after the last document comes the first. Returns
    `id_col`, `edited` (the edited text), `fingerprint`, `edited_fingerprint`
    (hexadecimal, eight digits an anchor), `positions`, `edited_positions` (where
    each anchor starts in the UTF-8 text), `n_chars`, and the likeness of the fingerprint to the edited
    text's (`near_edited`) and the next document's (`near_next`). Null texts are
    empty. Of rows that share an id, the next one in text order follows.
    """
    names = [id_col, "n_chars", "edited", "fingerprint", "edited_fingerprint", "positions", "edited_positions"]
    names += ["near_edited", "near_next"]

    def show(hashes: np.ndarray) -> str:
        return hashes.astype(">u4").tobytes().hex()

    def lists(values: tuple[np.ndarray, ...]) -> pa.Array:
        ends = np.cumsum([0, *map(len, values)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(values).astype(np.int32)))

    def compare(ids: list, texts: list[str]) -> pa.RecordBatch:
        """All rows but the last, which is only the next one of the row before it."""
        edited = [a[: len(a) - len(a) // 4] + b[: len(a) // 4] for a, b in zip(texts, texts[1:])]
        own, other = fingerprints(pa.array(texts, pa.large_string())), fingerprints(pa.array(edited, pa.large_string()))
        (own_at, own), (other_at, other) = zip(*own), zip(*other)
        columns = [
            pa.array(ids[:-1], pa.int64()),
            pa.array(map(len, texts[:-1]), pa.int64()),
            pa.array(edited, pa.string()),
            pa.array(map(show, own[:-1]), pa.string()),
            pa.array(map(show, other), pa.string()),
            lists(own_at[:-1]),
            lists(other_at),
            pa.array(map(likeness, own, other), pa.float64()),
            pa.array(map(likeness, own, own[1:]), pa.float64()),
        ]
        return pa.record_batch(columns, names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size, ended = [], [], 0, False
        for batch in batches:
            for key, text, extra in zip(*batch.select(["id", "text", "extra"]).columns):
                if ended:
                    continue
                ended = extra.as_py()
                ids.append(key.as_py())
                texts.append(text.as_py())
                size += len(texts[-1])
                if len(texts) > 1 and size > 1 << 20:
                    yield compare(ids, texts)
                    ids, texts, size = ids[-1:], texts[-1:], len(texts[-1])
        if len(texts) > 1:
            yield compare(ids, texts)

    kinds = ["bigint", "bigint", "string", "string", "string", "array<int>", "array<int>", "double", "double"]
    return with_next_text(docs, id_col, text_col).mapInArrow(run, ", ".join(map(" ".join, zip(names, kinds))))
