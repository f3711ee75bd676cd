"""Data quality: declared-constraint checks on tables and required-field rules
on landed documents.

Constraints are reported, not enforced: a duplicate key, a null in a required
column or an orphaned reference is counted per rule so a load never blocks on
data it cannot fix. Every check is an aggregate; nothing is collected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from puckflow.functions import arr
from puckflow.operators.merge import team_is_valid
from puckflow.plans.loading import valid_boxscore
from puckflow.schemas import FEED_KEYS, FOREIGN_KEYS, NOT_NULL, PRIMARY_KEYS


def _key(*columns: str) -> Column:
    """One or two key columns as a value that can be compared with other tables' keys."""
    texts = [F.col(c).cast("string") for c in columns] + [F.lit(None).cast("string")]
    return F.struct(texts[0].alias("a"), texts[1].alias("b"))


def _facts(table: str, rows: DataFrame) -> DataFrame:
    """What one pass over a table says about the rules: (target, key, rule, n). Its keys and
    references meet in the table they name, nulls are only counted."""

    def fact(target: str, key: Column, rule: str, holds: Column) -> Column:
        return F.when(holds, F.struct(F.lit(target).alias("target"), key.alias("key"), F.lit(f"{table}.{rule}").alias("rule")))

    nothing = F.struct(F.lit(None).cast("string").alias("a"), F.lit(None).cast("string").alias("b"))
    facts = [fact(table, _key(*PRIMARY_KEYS[table]), "primary_key", F.lit(True))]
    facts += [fact("", nothing, f"not_null:{c}", F.col(c).isNull()) for t, c in NOT_NULL if t == table]
    facts += [fact(parent, _key(c), f"foreign_key:{c}", F.col(c).isNotNull()) for t, c, parent, _ in FOREIGN_KEYS if t == table]
    found = rows.select(F.inline(F.array_compact(F.array(*facts))))
    return found.groupBy("target", "key", "rule").agg(F.count("*").alias("n"))


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per declared rule: (table_name, rule, violations).

    primary_key: rows whose key occurs more than once; not_null:<column>: null
    rows; foreign_key:<column>: rows with a non-null value missing from the
    parent key.

    Each table is read once. Its keys and references are counted where they are read,
    and counts that name the same key of the same table are then put together.
    """
    facts = reduce(DataFrame.union, [_facts(table, tables[table]) for table in PRIMARY_KEYS])
    known = F.sum(F.when(F.col("rule") == F.concat("target", F.lit(".primary_key")), F.col("n")))
    per_key = facts.groupBy("target", "key").agg(known.alias("known"), F.collect_list(F.struct("rule", "n")).alias("counts"))
    per_key = per_key.select("known", F.inline("counts"))
    broken = (
        F.when(F.col("rule").endswith(".primary_key"), F.col("n") > 1)
        .when(F.col("rule").contains(".not_null:"), F.lit(True))
        .otherwise(F.col("known").isNull())
    )
    violations = per_key.groupBy("rule").agg(F.sum(F.when(broken, F.col("n"))).alias("violations"))
    rules = [(t, "primary_key") for t in PRIMARY_KEYS] + [(t, f"not_null:{c}") for t, c in NOT_NULL]
    rules += [(t, f"foreign_key:{c}") for t, c, _, _ in FOREIGN_KEYS]
    rules = F.explode(F.array(*[F.struct(F.lit(t).alias("table_name"), F.lit(r).alias("rule")) for t, r in rules]))
    rules = facts.sparkSession.range(1).select(rules.alias("r")).select("r.*", F.concat_ws(".", "r.table_name", "r.rule").alias("name"))
    whole = rules.join(violations.withColumnRenamed("rule", "name"), "name", "left")
    return whole.select("table_name", "rule", F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"))


def _all(c: Column, pred) -> Column:
    return F.forall(arr(c), pred)


def roster_is_valid() -> Column:
    def ok(e):
        return (
            e["id"].isNotNull()
            & e["positionCode"].isNotNull()
            & e["firstName"]["default"].isNotNull()
            & e["lastName"]["default"].isNotNull()
        )

    return F.coalesce(
        _all(F.col("forwards"), ok) & _all(F.col("defensemen"), ok) & _all(F.col("goalies"), ok),
        F.lit(False),
    )


def profile_is_valid() -> Column:
    return F.coalesce(
        F.col("firstName.default").isNotNull() & F.col("lastName.default").isNotNull(), F.lit(False)
    )


def story_is_valid() -> Column:
    def goal_ok(g):
        return (
            g["eventId"].isNotNull()
            & g["playerId"].isNotNull()
            & _all(g["assists"], lambda a: a["playerId"].isNotNull())
        )

    def block_ok(b):
        return b["periodDescriptor"]["number"].isNotNull() & _all(b["goals"], goal_ok)

    return F.coalesce(_all(F.col("summary.scoring"), block_ok), F.lit(False))


def schedule_is_valid() -> Column:
    return F.coalesce(
        F.col("games").isNotNull() & _all(F.col("games"), lambda g: g["id"].isNotNull()), F.lit(False)
    )


# Required-field rule of every validated feed.
FEED_RULES = {
    "team": team_is_valid,
    "roster": roster_is_valid,
    "profile": profile_is_valid,
    "boxscore": valid_boxscore,
    "story": story_is_valid,
    "schedule": schedule_is_valid,
}


def invalid_documents(feed: str, docs: DataFrame) -> DataFrame:
    """(feed, seq, doc_key) of the distinct documents of one feed that break its rule."""
    bad = docs.where(~FEED_RULES[feed]()).select(
        F.lit(feed).alias("feed"), "seq", F.col(FEED_KEYS[feed]).cast("string").alias("doc_key")
    )
    return bad.dropDuplicates(["seq"])


def validate_feeds(feeds: dict[str, DataFrame]) -> DataFrame:
    """Every landed document breaking its feed's required-field rule."""
    parts = [invalid_documents(feed, docs) for feed, docs in feeds.items() if feed in FEED_RULES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
