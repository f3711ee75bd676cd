"""Choosing the newest documents from a stored list of them."""

from __future__ import annotations

from puckflow.operators.latest import latest_per_key, newest_documents, newest_keys
from puckflow.sources.sinks import materialize

DDL = "game_id bigint, seq bigint, plays array<string>"


def _chosen(spark, rows, wanted):
    docs = spark.createDataFrame(rows, DDL)
    only = spark.createDataFrame([(i,) for i in wanted], "game_id bigint")
    newest = materialize(spark, newest_keys(docs, "game_id", only), "newest")
    return newest_documents(docs, "game_id", newest), latest_per_key(docs, "game_id", only=only)


def test_documents_that_landed_once_are_not_shuffled(spark):
    found, expected = _chosen(spark, [(1, 1, ["a"]), (1, 2, ["b"]), (2, 3, None), (3, 4, ["c"])], [1, 2])
    assert sorted(found.collect()) == sorted(expected.collect()) == [(1, 2, ["b"]), (2, 3, None)]
    assert "hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()


def test_copies_and_missing_keys(spark):
    rows = [(1, 2, ["b"]), (1, 2, ["b"]), (1, 1, ["a"]), (1, 1, ["a"]), (2, 5, ["c"]), (None, 9, ["d"])]
    found, expected = _chosen(spark, rows, [1, 2, 7])
    assert sorted(found.collect()) == sorted(expected.collect()) == [(1, 2, ["b"]), (2, 5, ["c"])]
