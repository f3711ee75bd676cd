"""Vectors compressed to short codes: product quantisation by Lloyd's algorithm on cover trees.

Vectors are cut into equal parts, and each part is replaced by the number of the
nearest entry of its position's codebook. Every task keeps its vectors in cover
trees, one for each position: a node covers the points within a radius of its first
point, and its children do so with half the radius. Nodes hold the number and the sum
of their points. If a node's first point is nearer to one entry than to any other by
more than twice the radius, so are all its points (triangle inequality), and the whole
subtree is assigned at once. Only other nodes descend, at last to exact comparisons.

All values are integers, so that results are the same however the vectors are dealt.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from puckflow.sources.sinks import materialize

BLOCK = 1 << 14
LEAF = 8
_COMPARED = 1 << 15
LARGEST = 1 << 28  # above it squared distances may leave 64 bits


def _runs(lows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers low, low + 1, ... of every run, one run after the other."""
    return np.arange(sizes.sum()) + np.repeat(lows - np.cumsum(sizes) + sizes, sizes)


class Forest:
    """Cover trees over the parts of a block of vectors, one tree for each position.

    `points` are all parts in tree order and `order` says where each comes from
    (position * number of vectors + vector). A node covers points[low : low + size],
    the first of which is its centre; its children are nodes[child : child + children].
    """

    FIELDS = ["low", "size", "child", "children", "part"]

    def __init__(self, points: np.ndarray, order: np.ndarray, radius: np.ndarray, sums: np.ndarray, shape: dict):
        self.points, self.order, self.radius, self.sums = points, order, radius, sums
        for name in self.FIELDS:
            setattr(self, name, shape[name])

    @classmethod
    def grow(cls, vectors: np.ndarray, parts: int) -> "Forest":
        """Build the trees level by level, all nodes of a level together."""
        n, width = len(vectors), vectors.shape[1] // parts
        points = vectors.reshape(n, parts, width).swapaxes(0, 1).reshape(n * parts, width).copy()
        order = np.arange(n * parts)
        low, size, part = np.arange(parts) * n, np.full(parts, n), np.arange(parts)
        levels, known = [], parts
        while len(low):
            at = _runs(low, size)
            away = ((points[at] - np.repeat(points[low], size, axis=0)) ** 2).sum(axis=1)
            begins = np.cumsum(size) - size
            reach = np.maximum.reduceat(away, begins)
            sums = np.add.reduceat(points[at], begins, axis=0)
            inner = (size > LEAF) & (reach > 0)
            # Each node's first point without a child node starts one that takes the points near it.
            node = np.repeat(np.arange(len(low)), size * inner)
            rest, left = _runs(low[inner], size[inner]), np.arange(len(node))
            child, turn = np.zeros(len(node), np.int64), 0
            while len(left):
                own = node[left]
                new = np.append(True, own[1:] != own[:-1])
                centre = points[rest[left[new]]]
                near = ((points[rest[left]] - centre[np.cumsum(new) - 1]) ** 2).sum(axis=1) * 4 <= reach[own]
                child[left[near]] = turn
                left, turn = left[~near], turn + 1
            moved = np.lexsort((child, node))
            points[rest], order[rest] = points[rest[moved]], order[rest[moved]]
            node, child = node[moved], child[moved]
            first = np.flatnonzero(np.append(True, (node[1:] != node[:-1]) | (child[1:] != child[:-1]))[: len(node)])
            children = np.bincount(node[first], minlength=len(low))
            begin = known + np.cumsum(children) - children
            levels.append((np.sqrt(reach), sums, low, size, begin, children, part))
            known += len(first)
            low, size, part = rest[first], np.diff(np.append(first, len(node))), part[node[first]]
        radius, sums, *shape = (np.concatenate(column) for column in zip(*levels))
        return cls(points, order, radius, sums, dict(zip(cls.FIELDS, shape)))

    def pack(self) -> list[bytes]:
        shape = np.stack([getattr(self, name) for name in self.FIELDS])
        return [x.astype(kind).tobytes() for x, kind in zip((self.points, self.order, self.radius, self.sums, shape), _KINDS)]

    @classmethod
    def unpack(cls, packed: list[bytes], width: int) -> "Forest":
        points, order, radius, sums, shape = (np.frombuffer(x, kind) for x, kind in zip(packed, _KINDS))
        shape = dict(zip(cls.FIELDS, shape.reshape(len(cls.FIELDS), -1).astype(np.int64)))
        return cls(points.reshape(-1, width).astype(np.int64), order, radius, sums.reshape(-1, width), shape)

    def assign(self, books: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """The nearest entry in `books` (position, entry, component) of all points, the first on a
        tie, as runs of points with one entry: (low, size, sum of the points, position, entry)."""
        same = (books[:, :, None] == books[:, None]).all(axis=3)
        repeated = np.tril(same, -1).any(axis=2)
        nodes = np.arange(len(books))
        while len(nodes):
            apart = np.sqrt(_squares(self.points[self.low[nodes]], self.part[nodes], books, repeated).astype(float))
            nearest = apart.argmin(axis=1)
            best = apart[np.arange(len(nodes)), nearest]
            apart[np.arange(len(nodes)), nearest] = np.inf
            sure = apart.min(axis=1) - best > 2.000001 * self.radius[nodes] + 1e-6
            whole, nodes = nodes[sure], nodes[~sure]
            yield self.low[whole], self.size[whole], self.sums[whole], self.part[whole], nearest[sure]
            leaf = self.children[nodes] == 0
            single = _runs(self.low[nodes[leaf]], self.size[nodes[leaf]])
            part = np.repeat(self.part[nodes[leaf]], self.size[nodes[leaf]])
            for lo in range(0, len(single), _COMPARED):
                some, own = single[lo : lo + _COMPARED], part[lo : lo + _COMPARED]
                entry = _squares(self.points[some], own, books, repeated).argmin(axis=1)
                yield some, np.ones_like(some), self.points[some], own, entry
            nodes = _runs(self.child[nodes[~leaf]], self.children[nodes[~leaf]])

    def totals(self, books: np.ndarray) -> np.ndarray:
        """Number and sum of the parts nearest to each entry: (position, entry, 1 + component)."""
        total = np.zeros((*books.shape[:2], 1 + books.shape[2]), np.int64)
        for _, size, sums, part, entry in self.assign(books):
            np.add.at(total, (part, entry), np.column_stack([size, sums]))
        return total

    def codes(self, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per vector the nearest entry at each position, and the squared distances added up."""
        entries = np.zeros(len(self.points), np.int64)
        for low, size, _, _, entry in self.assign(books):
            entries[_runs(low, size)] = np.repeat(entry, size)
        n = len(self.points) // len(books)
        away = ((self.points - books[self.order // n, entries]) ** 2).sum(axis=1)
        placed, error = np.zeros_like(entries), np.zeros_like(away)
        placed[self.order], error[self.order] = entries, away
        return placed.reshape(-1, n).T, error.reshape(-1, n).sum(axis=0)


_KINDS = ["<i4", "<i4", "<f8", "<i8", "<i4"]


def _squares(points: np.ndarray, part: np.ndarray, books: np.ndarray, repeated: np.ndarray) -> np.ndarray:
    """Squared distances of points to the entries of their positions; repeated entries are out of reach."""
    away = np.where(repeated, np.iinfo(np.int64).max >> 1, 0)[part]
    for k in range(points.shape[1]):
        away += (points[:, k, None] - books[part, :, k]) ** 2
    return away


def _whole(vectors: pa.Array, scale: int) -> np.ndarray:
    flat = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(float) * scale)
    if np.abs(flat).max(initial=0) > LARGEST:
        raise ValueError(f"components must not exceed {LARGEST // scale}")
    return flat.astype(np.int64).reshape(len(vectors), len(flat) // max(len(vectors), 1))


def compress_vectors(
    vectors: DataFrame,
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> tuple[DataFrame, np.ndarray]:
    """Learn codebooks and encode every vector.

    Components are multiplied by `scale` and rounded down. The codebooks start with the
    vectors of the smallest ids and are replaced `rounds` times by the means of their
    parts, rounded down; an entry without parts stays.

    Returns rows of `id_col`, `codes` (an entry number for each position), `error` (the
    squared distances to the entries added up) and `label_col`, and the codebooks as an
    array (position, entry, component). Left out are vectors that are null, hold a null or
    non-finite component, or differ in length from the one with the smallest id.
    Repeated rows are encoded as often as they occur. Fewer vectors than `entries` give
    smaller codebooks, none give empty ones. Other columns are ignored. Needs the
    session's shared folder.
    """
    spark = vectors.sparkSession
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    known = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label"))
    known = known.where(F.col("vector").isNotNull() & (F.size("vector") > 0) & finite)
    start = known.orderBy("id", "vector").limit(entries).toArrow()
    length = len(start.column("vector")[0]) if start.num_rows else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    known, width = known.where(F.size("vector") == length), length // parts
    first = [x for x in start.column("vector").to_pylist() if len(x) == length]
    books = _whole(pa.array(first, pa.list_(pa.float64())), scale).reshape(len(first), parts, width if first else 0).swapaxes(0, 1)

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in _ended(batches):
            if batch is not None:
                held.append(batch)
            if held and (batch is None or sum(x.num_rows for x in held) >= BLOCK):
                table = pa.Table.from_batches(held).combine_chunks()
                held = []
                if table.num_rows:
                    ids, vector, label = (column.chunk(0) for column in table.columns)
                    tree = pa.array([Forest.grow(_whole(vector, scale), parts).pack()], pa.list_(pa.binary()))
                    ends = pa.array([0, len(ids)], pa.int32())
                    lists = [pa.ListArray.from_arrays(ends, x) for x in (ids, label)]
                    yield pa.record_batch([*lists, tree], names=["ids", "labels", "tree"])

    kind = known.schema["label"].dataType.simpleString()
    trees = materialize(spark, known.mapInArrow(grow, f"ids array<bigint>, labels array<{kind}>, tree array<binary>"), "cover-trees")

    for _ in range(rounds if len(first) else 0):
        shape, now = (*books.shape[:2], 1 + width), books

        def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(shape, np.int64)
            for batch in batches:
                for tree in batch.column("tree"):
                    sums += Forest.unpack(tree.as_py(), width).totals(now)
            yield pa.record_batch([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], names=["place", "total"])

        sums = np.zeros(shape, np.int64)
        added = trees.select("tree").mapInArrow(total, "place bigint, total bigint").groupBy("place").agg(F.sum("total").alias("total"))
        added = added.toArrow()
        sums.ravel()[added.column("place").to_numpy()] = added.column("total").to_numpy()
        used = sums[:, :, :1] > 0
        books = np.where(used, sums[:, :, 1:] // np.maximum(sums[:, :, :1], 1), books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, labels, tree in zip(*batch.columns):
                codes, error = Forest.unpack(tree.as_py(), width).codes(books)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(codes) + 1, dtype=np.int32) * parts), pa.array(codes.ravel().astype(np.int32)))
                yield pa.record_batch([ids.values, lists, pa.array(error), labels.values], names=[id_col, "codes", "error", label_col])

    return trees.mapInArrow(encode, f"{id_col} bigint, codes array<int>, error bigint, {label_col} {kind}"), books


def _ended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    """The batches, then None."""
    yield from batches
    yield None
