"""Passages that documents repeat from earlier ones, found by seed and extend.

- **Seeds.** Of the word runs of half the least length, each stretch of text as long as
  a repeat must be has one of lowest hash (winnowing). Equal stretches have the same
  one, so documents are joined on these seeds alone. Most seeds occur in one document
  and are dropped.
- **Extension.** Each seed is extended both ways as far as stretches share it. Where all
  of that is equal to an earlier document's, it is repeated as a whole. Of seeds with
  different surroundings, one document for each surrounding extends them to every
  stretch around the seed, and these are compared one by one.
- **Maximal repeats.** Repeated stretches that overlap or touch are one passage.

Groups of copies never turn into pairs: a document only needs to know the earliest
holder of each stretch, which is a minimum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from puckflow.llm.hashing import mix, slices, word_hashes
from puckflow.llm.totals import with_totals
from puckflow.sources.sinks import materialize

_A, _B = np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F)


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of the `width` words from each position."""
    if len(words) < width:
        return words[:0]
    if width == 1:
        return mix(words, 11)
    half = width // 2
    runs = run_hashes(words, half)
    runs = mix(runs[:-half] + runs[half:] * _A, half)
    return mix(runs[:-1] + words[width - 1 :] * _B, width) if width % 2 else runs


def first_lowest(values: np.ndarray, span: int) -> np.ndarray:
    """The place of the lowest of the `span` values from each position, the first on a tie."""
    at, size = np.arange(len(values)), 1
    while size < span:
        step = min(size, span - size)
        left, right = at[:-step], at[step:]
        at, size = np.where(values[left] <= values[right], left, right), size + step
    return at


def seeds(texts: pa.Array, least: int) -> dict[str, np.ndarray]:
    """Runs of stretches of `least` words that share a seed: the text's `row`, the word
    `at` which the first one starts, their number `count`, the hashes of the `seed` and
    of the `whole` run, and `first`, its place among the hashes of all `stretches`."""
    words, starts = word_hashes(texts, cased=True)
    stretches, half = run_hashes(words, least), (least + 1) // 2
    row = np.repeat(np.arange(len(texts)), np.diff(starts))[: len(stretches)]
    inside = np.flatnonzero(np.arange(len(row)) + least <= starts[row + 1])
    if not len(inside):
        none = np.zeros(0, np.int64)
        return dict(row=none, at=none, count=none, seed=words[:0], whole=words[:0], first=none, stretches=stretches)
    candidates = run_hashes(words, half)
    place = first_lowest(candidates, least - half + 1)[inside]
    new = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    count, first = np.diff(np.append(new, len(inside))), inside[new]
    last = first + count - 1
    whole = mix(stretches[first] + mix(stretches[last] + count.astype(np.uint64), 1) * _A, 2)
    return dict(
        row=row[first], at=first - starts[row[first]], count=count, seed=candidates[place[new]], whole=whole,
        first=first, stretches=stretches,
    )


def _find(least: int):
    names = ["doc", "digest", "at", "count", "seed", "whole"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = seeds(part.column("text"), least)
                own = [part.column(c).take(pa.array(found["row"])) for c in ("doc", "digest")]
                counts = [pa.array(found[c].astype(np.int32)) for c in ("at", "count")]
                yield pa.record_batch(own + counts + [pa.array(found[c].view(np.int64)) for c in ("seed", "whole")], names=names)

    return run


def _extend(least: int):
    """Every stretch around the wanted seeds of each text."""
    names = ["doc", "digest", "at", "seed", "stretch"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = seeds(part.column("text"), least)
                wanted = part.column("wanted")
                row = np.repeat(np.arange(part.num_rows), wanted.value_lengths().to_numpy())
                # Runs are in text order, so each wanted one is found by its row and word.
                place = np.searchsorted(found["row"] << 40 | found["at"], row << 40 | wanted.flatten().to_numpy())
                count = found["count"][place]
                step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                place = np.repeat(place, count)
                own = [part.column(c).take(pa.array(found["row"][place])) for c in ("doc", "digest")]
                hashes = [found["seed"][place], found["stretches"][found["first"][place] + step]]
                at = pa.array((found["at"][place] + step).astype(np.int32))
                yield pa.record_batch([*own, at, *(pa.array(x.view(np.int64)) for x in hashes)], names=names)

    return run


def _cut(least: int, id_col: str):
    """Take the repeated stretches out of each text."""

    def passages(n: int, repeats: list[dict] | None) -> np.ndarray:
        """Starts and ends of the passages that the repeated stretches make up."""
        if not repeats:
            return np.zeros((0, 2), np.int64)
        at, count = np.array([(x["at"], x["count"]) for x in repeats], np.int64).T
        edges = np.bincount(at, minlength=n + 1) - np.bincount(at + count - 1 + least, minlength=n + 1)
        return np.flatnonzero(np.diff(np.cumsum(edges) > 0, prepend=False)).reshape(-1, 2)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [id_col, "n_words", "n_removed", "kept", "passages"]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))]
        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                for key, text, repeats in zip(*(part.column(c).to_pylist() for c in ("id", "text", "repeats"))):
                    words = (text or "").encode().split()
                    own = passages(len(words), repeats).tolist()
                    kept, last = [], 0
                    for start, end in own:
                        kept += words[last:start]
                        last = end
                    kept += words[last:]
                    spans = [{"start": start, "end": end} for start, end in own]
                    rows.append((key, len(words), len(words) - len(kept), b" ".join(kept).decode(), spans))
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return run


def remove_repeats(docs: DataFrame, least: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word of a stretch of `least` words that also stands in a document
    with a smaller id. Stretches are judged on the texts as given.

    Returns per row `id_col`, `n_words`, `n_removed`, `kept` (the other words, joined by
    one space) and `passages`, the removed ones as spans of words (`start`, `end`). Words
    are runs of characters other than ASCII white space, compared unchanged. A null text
    has no words. Rows without an id come after all others; repeated rows and rows that
    share an id do not remove each other's words. Other columns are ignored. Needs the
    session's shared folder.
    """
    if least < 2:
        raise ValueError("a repeat has at least two words")
    spark = docs.sparkSession
    # The digest tells apart texts that share an id.
    number, text = F.col(id_col).cast("bigint"), F.col(text_col)
    last = F.lit((1 << 63) - 1)
    texts = docs.select(F.coalesce(number, last).alias("doc"), F.hash(text).alias("digest"), number.alias("id"), text.alias("text"))
    found = texts.mapInArrow(_find(least), "doc bigint, digest int, at int, count int, seed bigint, whole bigint")
    found = materialize(spark, found, "seeds")
    place = ["doc", "at"]
    common = with_totals(found, ["seed"], {"low": (F.min, "doc"), "high": (F.max, "doc")}, place).where("low < high")
    common = materialize(spark, common.drop("low", "high"), "common-seeds")
    common = materialize(spark, with_totals(common, ["seed", "whole"], {"earliest": (F.min, "doc")}, place), "extended-seeds")

    # The first holder of each surrounding compares its stretches with those of the others.
    holders = with_totals(common.where("doc = earliest"), ["seed"], {"low": (F.min, "doc"), "high": (F.max, "doc")}, place)
    wanted = holders.where("low < high").groupBy("doc", "digest").agg(F.array_distinct(F.collect_list("at")).alias("wanted"))
    around = texts.select("doc", "digest", "text").join(wanted, ["doc", "digest"])
    around = materialize(spark, around.mapInArrow(_extend(least), "doc bigint, digest int, at int, seed bigint, stretch bigint"), "stretches")
    around = with_totals(around, ["seed", "stretch"], {"earliest": (F.min, "doc")}, place)

    single = around.where("earliest < doc").select("doc", "digest", "at", F.lit(1).alias("count"))
    repeats = common.where("earliest < doc").select("doc", "digest", "at", "count").union(single)
    repeats = repeats.groupBy("doc", "digest").agg(F.collect_set(F.struct("at", "count")).alias("repeats"))
    whole = texts.join(repeats, ["doc", "digest"], "left").select("id", "text", "repeats")
    return whole.mapInArrow(
        _cut(least, id_col),
        f"{id_col} bigint, n_words bigint, n_removed bigint, kept string, passages array<struct<start:bigint,end:bigint>>",
    )
