"""Connected components of a link table, found by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from puckflow.sources.sinks import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of the links (a, b); a component is
    named after its smallest node.

    Each pass offers every node, and the node that its present label names, the
    smallest label among its neighbours, then replaces each label by that
    label's own. Chains shorten by about half in every pass. Labels stay in
    tables; only the number of changed labels reaches the driver.
    """
    spark = links.sparkSession
    both = links.select("a", "b").union(links.select("b", "a")).toDF("node", "other").distinct()
    both = materialize(spark, both, "links")
    labels = both.groupBy("node").agg(F.min("other").alias("component"))
    labels = materialize(spark, labels.select("node", F.least("node", "component").alias("component")), "labels")
    while True:
        near = both.join(labels.toDF("other", "offer"), "other").groupBy("node").agg(F.min("offer").alias("offer"))
        old = labels.join(near, "node")
        offers = old.select("node", "offer").union(old.select("component", "offer"))
        best = offers.groupBy("node").agg(F.min("offer").alias("offer"))
        hooked = labels.join(best, "node").select("node", F.least("component", "offer").alias("next"), "component")
        ends = hooked.select(F.col("node").alias("next"), F.col("next").alias("end"))
        moved = hooked.join(ends, "next").select(
            "node", F.col("end").alias("component"), (F.col("end") != F.col("component")).alias("moved")
        )
        moved = materialize(spark, moved, "labels")
        labels = moved.select("node", "component")
        if moved.where("moved").isEmpty():
            return labels
