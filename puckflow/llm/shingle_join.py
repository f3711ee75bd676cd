"""Near-duplicate documents: an exact join on sets of word shingles.

Two documents are linked when their sets of word shingles reach a Jaccard
similarity. They meet under keys that no linked pair can miss:

- **First shingles.** If all shingles are put in one order, two linked documents
  share one among the first fifth of each (for a similarity of 80 %), as they could
  not share enough others. A document posts these as its keys. Shingles found in
  very many documents come last in the order and are never keys, since they would
  put unrelated documents together.
- **Segments.** Documents with too few other shingles post keys of their whole sets
  as well: linked documents that share no key of the first kind both have too few.
  Linked sets differ in at most a number D of shingles that follows from their sizes.
  Every shingle is hashed into one of 1.5 D segments and XORed into it, so the sets
  agree in some segment. Linked documents lie in the same or in neighbouring bands of
  set size, so each posts segments for its own band and the next.

Candidates are then checked:

- **Verification.** Parity sketches, whose Hamming distance never exceeds the
  symmetric difference, discard most false candidates; the shingle sets of the
  others are compared exactly.

Large groups never turn into all their pairs. Equal sets are one node. Under
each key, every node is first compared with the most typical one alone. Then
only nodes under one key that are still in different components are compared,
which finds every link that can join two components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from puckflow.llm.components import connected_components
from puckflow.llm.hashing import mix, shingle_sets, slices
from puckflow.sources.sinks import materialize

SKETCH_BITS = 512
# In sketches of few bits large sets look alike, so they have another one.
LARGE_SET = 640
LARGE_SKETCH_BITS = 8192
SAMPLE_ONE_IN = 16
FREQUENT_IN_SAMPLE = 4
MOST_FREQUENT = 1 << 20
# Bits of the map that says which rows a list may hold: 8 MB, however long the list.
MARKS = 1 << 26

_SETS = "id bigint, n_shingles bigint, set_a bigint, set_b bigint, sketch array<bigint>, large_sketch array<bigint>, keys array<bigint>"


def _bands(percent: int, largest: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest size of each band, and how many shingles two linked sets may
    differ in when the larger one is in that band."""
    lows = [1]
    while lows[-1] <= largest:
        lows.append(-(-lows[-1] * 100 // percent))
        lows[-1] = max(lows[-1], lows[-2] + 1)
    lows.append(max(-(-lows[-1] * 100 // percent), lows[-1] + 1))
    lows.append(max(-(-lows[-1] * 100 // percent), lows[-1] + 1))
    lows = np.array(lows, np.int64)
    return lows[:-1], (100 - percent) * 2 * (lows[1:] - 1) // (100 + percent)


def _first_shingles(hashes, row, sizes, percent: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) for the first shingles of every row, in the order of their hashes and
    without those in `common`; rows with too few others also post all their segments."""
    rare = np.ones(len(hashes), bool)
    if len(common):
        near = np.minimum(np.searchsorted(common, hashes), len(common) - 1)
        rare = common[near] != hashes
    # A linked set shares at least `percent` of the row's shingles, so one of this many.
    needed = np.where(sizes > 0, sizes + 1 + -sizes * percent // 100, 0)
    own, whose = hashes[rare], row[rare]
    held = np.bincount(whose, minlength=len(sizes))
    first = np.arange(len(own)) - (np.cumsum(held) - held)[whose] < needed[whose]
    few = held < needed
    more = _every_segment(hashes[few[row]], row[few[row]], np.where(few, sizes, 0), percent)
    return np.concatenate([whose[first], more[0]]), np.concatenate([own[first], more[1]])


def _every_segment(hashes, row, sizes, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) for all segments of every row, so that linked sets share a key for certain.

    If two linked sets agree in empty segments only, all their filled ones differ, so both
    have no more filled segments than linked sets may differ in. Only such sets post their
    empty segments too; for others these would be keys that unrelated documents share.
    """
    lows, differ = _bands(percent, int(sizes.max(initial=1)))
    rows, keys = [], []
    for above in (0, 1):
        band = np.searchsorted(lows, sizes, "right") - 1 + above
        count = np.where((differ[band] > 0) & (sizes > 0), differ[band] + differ[band] // 2 + 2, 0)
        whose, start = np.repeat(np.arange(len(sizes)), count), np.cumsum(count) - count
        own = count[row] > 0
        slot = start[row[own]] + (mix(hashes[own], 100) % count[row[own]].astype(np.uint64)).astype(np.int64)
        parity, filled = np.zeros(len(whose), np.uint64), np.zeros(len(whose), bool)
        np.bitwise_xor.at(parity, slot, hashes[own])
        filled[slot] = True
        sparse = np.bincount(whose[filled], minlength=len(sizes)) <= differ[band]
        posted = filled | sparse[whose]
        label = (band[whose] << 40) + np.arange(len(whose)) - start[whose]
        rows.append(whose[posted])
        keys.append(mix(parity ^ mix(label.astype(np.uint64), 7))[posted])
    return np.concatenate(rows), np.concatenate(keys)


def _lists(row: np.ndarray, values: np.ndarray, n: int) -> pa.Array:
    order = np.argsort(row, kind="stable")
    starts = np.searchsorted(row[order], np.arange(n + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(starts), pa.array(values[order].view(np.int64)))


def _parities(hashes, row, n: int, bits: int) -> np.ndarray:
    """For every row, `bits` bits that say whether an odd number of its hashes fall on them."""
    odd = np.zeros(n * bits, np.uint8)
    np.bitwise_xor.at(odd, row * bits + (mix(hashes, 3) % np.uint64(bits)).astype(np.int64), np.uint8(1))
    return np.packbits(odd).view(np.int64)


def _sketcher(width: int, percent: int, frequent, every_segment: bool = False):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = frequent.value
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, at = shingle_sets(part.column("text"), width)
                sizes, n = np.diff(at), part.num_rows
                row = np.repeat(np.arange(n), sizes)
                some = np.flatnonzero(sizes)
                ids = np.zeros((2, n), np.uint64)
                if len(some):
                    ids[0, some] = np.add.reduceat(mix(hashes, 1), at[:-1][some])
                    ids[1, some] = np.bitwise_xor.reduceat(mix(hashes, 2), at[:-1][some])
                if every_segment:
                    rows, keys = _every_segment(hashes, row, sizes, percent)
                else:
                    rows, keys = _first_shingles(hashes, row, sizes, percent, common)
                large = sizes >= LARGE_SET
                own = large[row]
                wide = _parities(hashes[own], (np.cumsum(large) - 1)[row[own]], int(large.sum()), LARGE_SKETCH_BITS)
                wide_at = np.concatenate([[0], np.cumsum(large)]).astype(np.int32) * (LARGE_SKETCH_BITS // 64)
                yield pa.record_batch(
                    [
                        part.column("id"),
                        pa.array(sizes),
                        pa.array(ids[0].view(np.int64)),
                        pa.array(ids[1].view(np.int64)),
                        pa.ListArray.from_arrays(
                            pa.array(np.arange(n + 1, dtype=np.int32) * (SKETCH_BITS // 64)),
                            pa.array(_parities(hashes, row, n, SKETCH_BITS)),
                        ),
                        pa.ListArray.from_arrays(pa.array(wide_at), pa.array(wide)),
                        _lists(rows, keys, n),
                    ],
                    names=["id", "n_shingles", "set_a", "set_b", "sketch", "large_sketch", "keys"],
                )

    return sketch


def _frequent_shingles(texts: DataFrame, width: int):
    """Hashes of at most MOST_FREQUENT shingles that occur in many documents, as
    counted in one of SAMPLE_ONE_IN documents. Any choice gives the same links;
    this one keeps the keys selective."""

    def emit(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.record_batch([pa.array(shingle_sets(part.column("text"), width)[0].view(np.int64))], ["shingle"])

    sample = texts.where(F.pmod(F.xxhash64("id"), F.lit(SAMPLE_ONE_IN)) == 0)
    counts = sample.mapInArrow(emit, "shingle bigint").groupBy("shingle").count()
    top = counts.where(F.col("count") >= FREQUENT_IN_SAMPLE).orderBy(F.desc("count"), "shingle").limit(MOST_FREQUENT)
    found = top.select("shingle").toArrow().column(0).to_numpy()
    return np.sort(found.astype(np.int64).view(np.uint64))


def _similar_size(percent: int):
    small, large = F.least("a_n", "b_n"), F.greatest("a_n", "b_n")
    return small * 100 >= large * percent


def _close_sketches(percent: int):
    apart = sum(
        F.bit_count(F.col("a_sketch")[i].bitwiseXOR(F.col("b_sketch")[i])) for i in range(SKETCH_BITS // 64)
    )
    return apart * (100 + percent) <= (F.col("a_n") + F.col("b_n")) * (100 - percent)


def _close_large_sketches(percent: int):
    """Like `_close_sketches`; true if one of the sets is not large."""
    apart = F.zip_with("a_large_sketch", "b_large_sketch", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    apart = F.aggregate(apart, F.lit(0), lambda total, bits: total + bits)
    return F.coalesce(apart * (100 + percent) <= (F.col("a_n") + F.col("b_n")) * (100 - percent), F.lit(True))


def _marked(rows: DataFrame, listed: DataFrame, columns: list[str]) -> DataFrame:
    """`rows` with a column `marked`: true for all that agree with a row of `listed` in
    `columns`, and by chance for some others. Only the map of marks is moved, so that a join
    with a long list need not shuffle the rows that it does not hold."""
    place = F.pmod(F.xxhash64(*columns), F.lit(MARKS)) + 1
    marks = listed.groupBy(F.bitmap_bucket_number(place).alias("bucket"))
    marks = marks.agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("marks"))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("marks", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = rows.withColumn("bucket", F.bitmap_bucket_number(place)).join(F.broadcast(marks), "bucket", "left")
    return found.select(*rows.columns, F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False)).alias("marked"))


def _sided(nodes: DataFrame, side: str) -> DataFrame:
    return nodes.toDF(*[side if c == "id" else f"{side}_{c}" for c in nodes.columns])


def _verified(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose texts reach the similarity. Only texts that are compared are moved."""
    seen = nodes.select("id", "n", "large_sketch")
    pairs = pairs.join(_sided(seen, "a"), "a").join(_sided(seen, "b"), "b").where(_close_large_sketches(percent))
    pairs = materialize(pairs.sparkSession, pairs.select("a", "b"), "candidates")
    compared = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = _marked(texts, compared, ["id"]).where("marked").drop("marked")
    texts = texts.join(compared, "id", "left_semi").dropDuplicates(["id"])
    texts = materialize(pairs.sparkSession, texts, "node-texts")

    def compare(batches):
        for batch in batches:
            for part in slices(batch, "a_text"):
                for own in slices(part, "b_text"):
                    x, x_at = shingle_sets(own.column("a_text"), width)
                    y, y_at = shingle_sets(own.column("b_text"), width)
                    keep = []
                    for i in range(own.num_rows):
                        p, q = x[x_at[i] : x_at[i + 1]], y[y_at[i] : y_at[i + 1]]
                        shared = len(np.intersect1d(p, q, assume_unique=True))
                        keep.append(100 * shared >= percent * (len(p) + len(q) - shared))
                    yield own.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    both = pairs.join(texts.toDF("b", "b_text"), "b").join(texts.toDF("a", "a_text"), "a")
    return both.select("a", "b", "a_text", "b_text").mapInArrow(compare, "a bigint, b bigint")


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    percent: int = 80,
    width: int = 5,
    every_segment: bool = False,
) -> DataFrame:
    """Group documents whose sets of `width`-word shingles have a Jaccard
    similarity of at least `percent` hundredths, directly or through others.

    Returns a row per document: `id_col`, `n_shingles` (size of its set) and
    `component_id` (the smallest id in its group). Words are runs of characters
    other than ASCII white space, with A-Z lower-cased. A text of fewer words is
    one shingle; a null text or one without words has none and stays alone.
    Repeated rows are returned as often as they occur. Other columns of `docs`
    are ignored, whatever their names. Needs the session's shared folder.

    All links are found. With `every_segment` documents meet by segments of their whole
    sets alone: common shingles need not be counted first, but there are about three
    times as many keys, and documents with common passages share some of them.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    common = np.zeros(0, np.uint64) if every_segment else _frequent_shingles(texts, width)
    sketcher = _sketcher(width, percent, spark.sparkContext.broadcast(common), every_segment)
    sets = materialize(spark, texts.mapInArrow(sketcher, _SETS), "shingle-sets")

    # One node for each different set, named after its smallest id. Equal sets are dealt into
    # parts, so that a set held by very many documents does not end in one task. The others
    # are taken out by a list of them; sets that it cannot hold stay where they are.
    same = ["n_shingles", "set_a", "set_b"]
    part = F.pmod(F.hash("id"), F.lit(int(spark.conf.get("spark.sql.shuffle.partitions")))).alias("part")
    classes = sets.where("n_shingles > 0").groupBy(*same).agg(F.min("id").alias("node"), F.collect_set(part).alias("parts"))
    classes = materialize(spark, classes, "classes")
    copies = sets.select("id", *same).join(classes.drop("parts"), same).where("id != node").select("id", *same).distinct()
    copies = materialize(spark, copies, "copies")
    filled = _marked(sets.where("n_shingles > 0 and id is not null"), copies, ["id", *same])
    nodes = filled.where("marked").join(copies, ["id", *same], "left_anti").unionByName(filled.where("not marked")).drop("marked")
    nodes = nodes.withColumnRenamed("n_shingles", "n")
    postings = nodes.select("id", F.explode("keys").alias("key"))
    postings = postings.withColumn("size", F.count("*").over(Window.partitionBy("key")))
    shared = materialize(spark, postings.where("size > 1"), "shared-keys")
    weights = shared.groupBy("id").agg(F.sum(F.log2("size")).alias("weight"))
    slim = materialize(spark, nodes.select("id", "n", "sketch", "large_sketch").join(weights, "id"), "nodes")
    seen = slim.select("id", "n", "sketch")
    may_link = _similar_size(percent) & _close_sketches(percent)

    # Compare every node with the most typical one under each of its keys.
    centres = shared.join(slim.select("id", "weight"), "id").groupBy("key")
    centres = centres.agg(F.max_by("id", F.struct("weight", "id")).alias("a"))
    stars = shared.select("key", F.col("id").alias("b")).join(centres, "key").where("a != b").select("a", "b").distinct()
    stars = stars.join(_sided(seen, "a"), "a").join(_sided(seen, "b"), "b").where(may_link).select("a", "b")
    stars = materialize(spark, stars, "near-pairs")
    links = materialize(spark, _verified(stars, slim, texts, width, percent), "links")
    groups = connected_components(links)

    # Then compare nodes that share a key and are still apart. Two under a key have just been compared.
    placed = shared.where("size > 2").join(groups.withColumnRenamed("node", "id"), "id", "left")
    placed = placed.select("key", "id", F.coalesce("component", "id").alias("component"))
    split = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    apart = placed.join(split.where("low < high"), "key", "left_semi").join(seen, "id")
    apart = materialize(spark, apart, "split-keys")
    cross = _sided(apart, "a").join(
        _sided(apart, "b"), (F.col("a_key") == F.col("b_key")) & (F.col("a_component") < F.col("b_component")) & may_link
    )
    cross = cross.select("a", "b").distinct().join(stars.union(stars.select("b", "a")), ["a", "b"], "left_anti")
    more = materialize(spark, _verified(cross, slim, texts, width, percent), "more-links")
    if not more.isEmpty():
        groups = connected_components(links.union(more))

    named = classes.join(groups, "node", "left")
    named = named.select(*same, F.explode("parts").alias("part"), F.coalesce("component", "node").alias("component_id"))
    found = sets.select("id", *same, part).join(named, [*same, "part"], "left")
    return found.select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )
