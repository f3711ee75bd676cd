"""Work on rows in order, with keys of any size.

Rows are sorted globally into ranges, so a key with a large share of all rows is
spread over many ranges. Each range is worked off by itself, and what a range knows
of a key (one row) is then passed on to the later ranges of the same key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from puckflow.sources.sinks import materialize

PART = "_part"


def in_ranges(rows: DataFrame, order: Sequence[Column | str], name: str) -> DataFrame:
    """The rows with the number of the range they fall in (`_part`), written once so
    that the numbers stay fixed."""
    return materialize(rows.sparkSession, rows.orderBy(*order).withColumn(PART, F.spark_partition_id()), name)


def greatest_before(points: DataFrame, facts: DataFrame, key: str, at: str, value: str) -> DataFrame:
    """Add to each point the greatest `value` of the facts with its `key` and an earlier
    `at`, or null. No pairs of points and facts are formed.

    At equal times points are sorted before facts, so a fact counts only after its time.
    """
    wanted = F.struct(*points.columns)
    none = F.lit(None)
    both = points.select(key, at, none.cast(facts.schema[value].dataType).alias(value), wanted.alias("point"))
    both = both.union(facts.select(key, at, value, none.alias("point")).where(F.col(value).isNotNull()))
    both = in_ranges(both, [key, at, F.asc_nulls_first(value)], "timeline")
    so_far = Window.partitionBy(PART, key).orderBy(at, F.asc_nulls_first(value))
    own = F.max(value).over(so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = both.select(PART, F.col(key).alias("_key"), "point", own.alias("_own")).where("point is not null")
    earlier = Window.partitionBy(key).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    ends = both.groupBy(key, PART).agg(F.max(value).alias("_last"))
    ends = ends.select(PART, F.col(key).alias("_key"), F.max("_last").over(earlier).alias("_carried")).where("_carried is not null")
    joined = rows.join(ends, [PART, "_key"], "left")
    return joined.select("point.*", F.greatest("_own", "_carried").alias(value))


def longest_runs(rows: DataFrame, key: str, order: Sequence[str], holds: Column) -> DataFrame:
    """(key, longest): the greatest number of successive rows of a key for which `holds` is true.

    Of each range the first, last and longest run of a key are kept, and whether it is
    one run from end to end, so that runs which cross ranges are put together again.
    """
    rows = in_ranges(rows.select(key, *order, F.coalesce(holds, F.lit(False)).alias("_holds")), [key, *order], "runs")
    so_far = Window.partitionBy(PART, key).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    breaks = F.sum((~F.col("_holds")).cast("bigint")).over(so_far)
    runs = rows.select(PART, key, "_holds", breaks.alias("breaks"))
    runs = runs.groupBy(PART, key, "breaks").agg(F.count_if("_holds").alias("length"))
    parts = runs.groupBy(key, PART).agg(
        F.coalesce(F.max(F.when(F.col("breaks") == 0, F.col("length"))), F.lit(0)).alias("first"),
        F.max_by("length", "breaks").alias("last"),
        F.max("length").alias("longest"),
        (F.max("breaks") == 0).alias("unbroken"),
    )
    known = parts.groupBy(key).agg(F.sort_array(F.collect_list(F.struct(PART, "first", "last", "longest", "unbroken"))).alias("parts"))
    zero = F.lit(0).cast("bigint")

    def merge(done: Column, part: Column) -> Column:
        joined = done["open"] + part["first"]
        return F.struct(
            F.when(part["unbroken"], joined).otherwise(part["last"]).alias("open"),
            F.greatest(done["longest"], joined, part["longest"]).alias("longest"),
        )

    whole = F.aggregate("parts", F.struct(zero.alias("open"), zero.alias("longest")), merge)
    return known.select(key, whole["longest"].alias("longest"))
