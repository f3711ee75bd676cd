"""Totals of groups given to each of their rows, with no group in one task."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_totals(
    rows: DataFrame, keys: list[str], totals: dict[str, tuple[Callable[[str], Column], str]], spread_by: list[str]
) -> DataFrame:
    """Add columns `totals`, name: (function, column), to the rows of each group of
    equal `keys`, nulls being equal. A function such as F.min or F.sum must give the
    same for a whole and for the results of its parts.

    Groups are cut into as many parts as there are shuffle partitions, by a hash of
    `spread_by`. Each part is totalled and joined by itself, so a group with a large
    share of all rows is spread over all tasks.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cut = rows.withColumn("_part", F.pmod(F.hash(*spread_by), F.lit(parts)))
    partial = cut.groupBy(*keys, "_part").agg(*[total(column).alias(name) for name, (total, column) in totals.items()])
    whole = partial.groupBy(*keys).agg(
        *[total(name).alias(name) for name, (total, _) in totals.items()], F.collect_list("_part").alias("_parts")
    )
    back = whole.select(*[F.col(k).alias(f"_{k}") for k in keys], *totals, F.explode("_parts").alias("_of"))
    same = F.col("_part") == F.col("_of")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_{k}"))
    return cut.join(back, same).select(*rows.columns, *totals)
