"""Play-by-play credits and per-game player totals.

A play earns zero, one or two credits by its type. The rules are data, so a
new counter is one more tuple. Credits are built with one `inline` over a
filtered array per play (no Python), totalled with one partially aggregated
pass, and attached to box-score skater lines with an equi-join; every stage
is keyed by game, so the whole chain runs on the game partitioning of the
deduplicated play documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from puckflow.functions import arr

# Credit rules: (play typeDescKey, player field of details, stat, amount field).
# An amount field of None credits 1; a null amount counts 0.
CREDIT_RULES: list[tuple[str, str, str, str | None]] = [
    ("faceoff", "winningPlayerId", "faceoff_wins", None),
    ("faceoff", "losingPlayerId", "faceoff_losses", None),
    ("hit", "hittingPlayerId", "hits", None),
    ("blocked-shot", "blockingPlayerId", "blocks", None),
    ("penalty", "committedByPlayerId", "penalty_minutes", "duration"),
]

STATS = ["faceoff_wins", "faceoff_losses", "hits", "blocks", "penalty_minutes"]


def credit_fields(rules=CREDIT_RULES) -> list[str]:
    """The `details` fields the credit rules read."""
    out = []
    for _, field, _, amount in rules:
        for f in [field, amount]:
            if f is not None and f not in out:
                out.append(f)
    return out


def slim_play_docs(play_docs: DataFrame, rules=CREDIT_RULES) -> DataFrame:
    """Play documents cut down to what the credit rules read: game_id, seq,
    landed_at and `plays` as an array of (eventId, typeDescKey, details) with
    only the rules' detail fields.

    Every kept field is an array field extraction, so Parquet reads only those
    leaf columns of the largest table; a null `details` reads as all-null
    fields, which earns no credit either way.
    """
    fields = credit_fields(rules)
    zipped = F.arrays_zip(
        F.col("plays.eventId").alias("eventId"),
        F.col("plays.typeDescKey").alias("typeDescKey"),
        *[F.col(f"plays.details.{f}").alias(f) for f in fields],
    )
    shaped = F.transform(
        zipped,
        lambda z: F.struct(
            z["eventId"].alias("eventId"),
            z["typeDescKey"].alias("typeDescKey"),
            F.struct(*[z[f].alias(f) for f in fields]).alias("details"),
        ),
    )
    return play_docs.select("game_id", "seq", "landed_at", shaped.alias("plays"))


def play_credits(play_latest: DataFrame, rules=CREDIT_RULES) -> DataFrame:
    """(game_id, event_id, player_id, stat, amount), one row per credit.

    A null player id or null details gives no credit; players outside the
    game's line-up are kept here. Accepts full or slim play documents.
    """
    plays = play_latest.select("game_id", F.explode(arr("plays")).alias("p"))
    d = F.col("p.details")
    kind = F.col("p.typeDescKey")
    candidates = F.array(
        *[
            F.struct(
                F.lit(stat).alias("stat"),
                d[field].alias("player_id"),
                (F.lit(1) if amount is None else F.coalesce(d[amount], F.lit(0))).alias("amount"),
                (kind == F.lit(type_key)).alias("applies"),
            )
            for type_key, field, stat, amount in rules
        ]
    )
    earned = F.filter(
        candidates, lambda c: F.coalesce(c["applies"], F.lit(False)) & c["player_id"].isNotNull()
    )
    credits = plays.select("game_id", F.col("p.eventId").alias("event_id"), F.inline(earned))
    return credits.select("game_id", "event_id", "player_id", "stat", F.col("amount").cast("int"))


def play_totals(credits: DataFrame, stats=STATS) -> DataFrame:
    """Five counters per (game_id, player_id) with at least one credit."""
    return credits.groupBy("game_id", "player_id").agg(
        *[
            F.sum(F.when(F.col("stat") == s, F.col("amount")).otherwise(F.lit(0)))
            .cast("bigint")
            .alias(s)
            for s in stats
        ]
    )


SKATER_STATS_COLUMNS = [
    "player_id",
    "game_id",
    "toi",
    "faceoff_wins",
    "faceoff_losses",
    "hits",
    "blocks",
    "penalty_minutes",
    "shots",
    "plus_minus",
    "team_abbrev",
]


def skater_game_stats(skaters: DataFrame, totals: DataFrame) -> DataFrame:
    """Box-score skater lines with that skater's play totals; credits of anyone
    without a skater line in the game are dropped, and 0 fills missing counters."""
    joined = skaters.join(totals, ["game_id", "player_id"], "left")
    return joined.select(
        "player_id",
        "game_id",
        "toi",
        *[F.coalesce(F.col(s), F.lit(0)).cast("int").alias(s) for s in STATS[:4]],
        F.coalesce(F.col("penalty_minutes"), F.lit(0)).cast("int").alias("penalty_minutes"),
        "shots",
        "plus_minus",
        "team_abbrev",
    )


def dropped_credits(credits: DataFrame, skaters: DataFrame, goalies: DataFrame) -> DataFrame:
    """Credits that match no skater line of their game, per (game, player, stat),
    flagged when the player is one of that game's goalies."""
    lines = skaters.select("game_id", "player_id")
    orphan = credits.join(lines, ["game_id", "player_id"], "left_anti")
    per = orphan.groupBy("game_id", "player_id", "stat").agg(
        F.count(F.lit(1)).alias("credits"), F.sum("amount").cast("bigint").alias("amount")
    )
    keepers = goalies.select("game_id", "player_id").distinct().withColumn("is_goalie", F.lit(True))
    flagged = per.join(keepers, ["game_id", "player_id"], "left")
    return flagged.select(
        "game_id",
        "player_id",
        "stat",
        "credits",
        "amount",
        F.coalesce("is_goalie", F.lit(False)).alias("is_goalie"),
    )
