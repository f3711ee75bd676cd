"""Choosing the winning landed document per key.

A key (a game, a player, a team) may land many times: live snapshots, later
corrections and exact re-deliveries. The winner is the document with the
largest landing order `seq`; rows that share a key and a `seq` are copies, so
any one of them stands for all.

The winner is found in two steps, so that only winning documents are shuffled: the largest `seq` per key is a
partially aggregated max over two narrow columns (one hot key, such as a game
polled live hundreds of times, collapses to one row per map task), and the
documents are then semi-joined to those (key, seq) pairs. Adaptive execution
broadcasts the pair list when its measured size is small and splits a skewed
key otherwise. A final de-duplication on the key removes re-delivered copies
and leaves the documents hash-partitioned by key, which the per-game
aggregations downstream reuse without another shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def latest_per_key(
    df: DataFrame, key: str | Sequence[str], order: str | Sequence[str] = "seq", only: DataFrame | None = None
) -> DataFrame:
    """One row per key: the row that is largest in the `order` columns, compared
    left to right.

    Rows tied on the key and every order column must be copies of each other;
    one is kept. Several order columns are compared as one struct, so the
    winner is still one narrow aggregate and one semi-join.

    `only` names the wanted keys. They restrict the list of winners, never the
    documents, so a key with very many documents is not gathered in one task.
    """
    keys = _keys(key)
    orders = _keys(order)
    if len(orders) == 1:
        winners = df.groupBy(*keys).agg(F.max(orders[0]).alias(orders[0]))
    else:
        best = F.max(F.struct(*[F.col(o) for o in orders])).alias("_best")
        winners = df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{o}").alias(o) for o in orders])
    if only is not None:
        winners = winners.join(only.select(*keys), keys, "left_semi")
    return df.join(winners, [*keys, *orders], "left_semi").dropDuplicates(keys)


def newest_keys(df: DataFrame, key: str, only: DataFrame | None = None) -> DataFrame:
    """(key, seq, copies): the largest `seq` of every key, or of the wanted ones, and how
    many documents have both."""
    counted = df.groupBy(key, "seq").agg(F.count("*").alias("copies"))
    newest = counted.groupBy(key).agg(F.max(F.struct("seq", "copies")).alias("newest")).select(key, "newest.*")
    return newest if only is None else newest.join(only.select(key), key, "left_semi")


def newest_documents(df: DataFrame, key: str, newest: DataFrame) -> DataFrame:
    """The same rows as `latest_per_key`, from a stored table of `newest_keys`. As its size
    is known, it is sent to the documents while it is small, whatever their size; only
    documents that landed in several copies are shuffled."""
    single = df.join(newest.where("copies = 1"), [key, "seq"], "left_semi")
    repeated = newest.where("copies > 1")
    if repeated.isEmpty():
        return single
    return single.union(df.join(repeated, [key, "seq"], "left_semi").dropDuplicates([key]))


def latest_documents(feeds: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per feed and document key: the winning seq, how many distinct documents
    landed under the key, and when the winner landed.

    `feeds` maps a feed name to (documents, key column). Keys are compared as
    stored and reported as text.
    """
    parts = []
    for feed, (docs, key) in feeds.items():
        per_key = docs.groupBy(F.col(key).alias("k")).agg(
            F.max("seq").alias("latest_seq"),
            F.count_distinct("seq").alias("landings"),
            F.max_by("landed_at", "seq").alias("latest_landed_at"),
        )
        parts.append(
            per_key.select(
                F.lit(feed).alias("feed"),
                F.col("k").cast("string").alias("doc_key"),
                "latest_seq",
                "landings",
                "latest_landed_at",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
