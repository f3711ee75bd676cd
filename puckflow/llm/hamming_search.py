"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

Codes are cut into segments. If two codes differ in fewer than m (r + 1) bits,
one of their m segments differs in r bits at most. The search looks up every
segment of a query with 0, 1, 2, ... changed bits. After radius r everything
nearer than m (r + 1) has been seen, so a query is finished once its kth
neighbour is.

Equal codes are searched once, whoever holds them, so a very common code costs
no more than a rare one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from puckflow.sources.sinks import materialize


def sign_code(vector: str | Column, bits: int) -> Column:
    """One bit per component of a vector, set where it is positive, as text of 0 and 1;
    null for a null vector."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    parts = F.transform(F.slice(vector, 1, bits), lambda x: F.when(x > 0, "1").otherwise("0"))
    return F.when(vector.isNotNull(), F.rpad(F.concat_ws("", parts), bits, "0"))


def _sum(columns) -> Column:
    return reduce(lambda a, b: a + b, columns)


def _probes(codes: DataFrame, names: list[str], widths: list[int], radius: int) -> DataFrame:
    """Every segment of each code with `radius` bits changed, as (segment, value). Bits are
    changed one after the other, from low to high, so that each value comes up once."""
    probes = codes.select("*", F.posexplode(F.array(*names)).alias("segment", "value"), F.lit(0).alias("low"))
    width = F.element_at(F.array(*map(F.lit, widths)), F.col("segment") + 1)
    for _ in range(radius):
        probes = probes.where(F.col("low") < width)
        probes = probes.select(*codes.columns, "segment", "value", F.explode(F.sequence("low", width - 1)).alias("bit"))
        value = F.col("value").bitwiseXOR(F.expr("shiftleft(1L, bit)"))
        probes = probes.select(*codes.columns, "segment", value.alias("value"), (F.col("bit") + 1).alias("low"))
    return probes.drop("low")


def nearest_codes(
    codes: DataFrame, queries: DataFrame, k: int = 10, bits: int = 64, id_col: str = "vec_id", code_col: str = "code"
) -> DataFrame:
    """The `k` rows of `codes` nearest to each row of `queries` in Hamming distance.

    Both have `id_col` and `code_col`, text of `bits` characters 0 and 1; rows with
    a null code are left out. Returns `id_col`, `rank` from 1, `neighbour_id` and
    `distance`. On equal distance the smaller id comes first. A query finds its own
    row if `codes` holds it. With fewer than `k` codes all are returned; repeated
    rows of `codes` are one neighbour, repeated queries are answered once. Needs
    the session's shared folder.
    """
    spark = codes.sparkSession
    pick = [F.col(id_col).alias("id"), F.col(code_col).alias("code")]
    stored, asked = codes.select(pick).dropna().distinct(), queries.select(pick).dropna().distinct()
    total = stored.count()
    if not total:
        return asked.select(F.col("id").alias(id_col), *_answer("null", "null", "null")).where("false")

    # Segments of about log2(n) bits keep buckets near one code each.
    width = max(4, min(bits, total.bit_length()))
    count = -(-bits // width)
    cuts = [(i * bits // count, (i + 1) * bits // count) for i in range(count)]
    names = [f"s{i}" for i in range(count)]
    segments = [
        F.conv(F.substring("code", lo + 1, hi - lo), 2, 10).cast("bigint").alias(name) for name, (lo, hi) in zip(names, cuts)
    ]

    # The k smallest ids of each code are all that can be among its neighbours' first k.
    order = F.row_number().over(Window.partitionBy("code").orderBy("id"))
    holders = stored.withColumn("place", order).where(F.col("place") <= k)
    holders = holders.groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    table = materialize(spark, holders.select("ids", *segments), "codes")
    wanted = materialize(spark, asked.select("code").distinct().select("code", *segments), "query-codes")

    buckets = table.select("*", F.posexplode(F.array(*names)).alias("segment", "value"))
    best = None
    open_codes = wanted
    for radius in range(max(hi - lo for lo, hi in cuts) + 1):
        # Far more rows than the codes they come from, so never to be broadcast.
        probes = _probes(open_codes, names, [hi - lo for lo, hi in cuts], radius).hint("merge")
        found = probes.alias("q").join(buckets.alias("c"), ["segment", "value"])
        apart = [F.bit_count(F.col(f"q.{n}").bitwiseXOR(F.col(f"c.{n}"))) for n in names]
        # A code is taken once: in the first of its segments that is nearest.
        nearest = F.array_position(F.array(*apart), F.least(*apart) if count > 1 else apart[0]) - 1
        found = found.where((F.array_min(F.array(*apart)) == radius) & (nearest == F.col("segment")))
        found = found.select("q.code", _sum(apart).alias("distance"), F.explode("c.ids").alias("neighbour_id"))
        if best is not None:
            found = found.union(best.join(open_codes.select("code"), "code", "left_semi").select(found.columns))
        place = F.row_number().over(Window.partitionBy("code").orderBy("distance", "neighbour_id"))
        ranked = found.withColumn("rank", place).where(F.col("rank") <= k)
        ranked = materialize(spark, ranked, "neighbours")
        sure = count * (radius + 1) - 1
        state = ranked.groupBy("code").agg(F.count("*").alias("n"), F.max("distance").alias("far"))
        done = state.where((F.col("n") >= min(k, total)) & (F.col("far") <= sure))
        finished = ranked.join(done.select("code"), "code", "left_semi")
        answers = finished if radius == 0 else answers.union(finished)
        open_codes = materialize(spark, open_codes.join(done.select("code"), "code", "left_anti"), "open-codes")
        best = ranked
        if open_codes.isEmpty():
            break
    else:
        answers = answers.union(best.join(open_codes.select("code"), "code", "left_semi"))
    found = asked.join(answers, "code")
    return found.select(F.col("id").alias(id_col), *_answer("rank", "neighbour_id", "distance"))


def _answer(rank: str, neighbour: str, distance: str) -> list[Column]:
    return [
        F.expr(rank).cast("int").alias("rank"),
        F.expr(neighbour).cast("bigint").alias("neighbour_id"),
        F.expr(distance).cast("int").alias("distance"),
    ]
