"""Keyed upserts and the dimension loads.

Parquet has no MERGE, so an upsert is a join that produces the whole new
table, which the caller writes to a new location (never over the files it is
reading). Both forms shuffle target and source once on the key; the source is
reduced to one row per key first, so a repeated key cannot multiply rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from puckflow.functions import arr
from puckflow.operators.flatten import PLAYER_COLUMNS, flatten_roster
from puckflow.operators.latest import latest_per_key


def upsert_update(
    target: DataFrame, source: DataFrame, keys: Sequence[str], set_columns: Sequence[str]
) -> DataFrame:
    """Insert new keys; for existing keys set only `set_columns` from the source
    (a null included) and keep every other column.

    A source key missing from the target is inserted with the source's values
    for the columns it has and null elsewhere. The result has the target's
    columns. `source` must hold one row per key.
    """
    keys = list(keys)
    t = target.withColumn("_in_target", F.lit(True))
    s = source.withColumn("_in_source", F.lit(True))
    s = s.select(*keys, "_in_source", *[F.col(c).alias(f"_src_{c}") for c in source.columns if c not in keys])
    j = t.join(s, keys, "full")
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in set_columns:
            out.append(
                F.when(F.col("_in_source"), F.col(f"_src_{c}")).otherwise(F.col(c)).alias(c)
            )
        elif c in source.columns:
            out.append(
                F.when(F.col("_in_target"), F.col(c)).otherwise(F.col(f"_src_{c}")).alias(c)
            )
        else:
            out.append(F.col(c))
    return j.select(*out)


def upsert_replace(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace whole rows on a key match and insert new keys; columns the source
    does not supply become null. `source` must hold one row per key."""
    keys = list(keys)
    kept = target.join(source.select(*keys), keys, "left_anti")
    return kept.unionByName(source, allowMissingColumns=True).select(*target.columns)


def team_is_valid():
    """A team document with abbreviation, name, conference, division and logo."""
    return F.coalesce(
        F.col("abbr").isNotNull()
        & F.col("name").isNotNull()
        & F.col("conference.name").isNotNull()
        & F.col("division.name").isNotNull()
        & F.col("logo").isNotNull(),
        F.lit(False),
    )


def teams_from_documents(team_docs: DataFrame) -> DataFrame:
    """The teams table: per abbreviation (byte for byte), the latest valid document."""
    valid = team_docs.where(team_is_valid())
    latest = latest_per_key(valid, "abbr")
    return latest.select(
        F.col("abbr").alias("team_abbrev"),
        F.col("name").alias("team_name"),
        F.col("conference.name").alias("conference"),
        F.col("division.name").alias("division"),
        F.col("logo").alias("logo_url"),
    )


def roster_entry_is_valid():
    return F.coalesce(
        F.col("player_id").isNotNull()
        & F.col("position_code").isNotNull()
        & F.col("first_name").isNotNull()
        & F.col("last_name").isNotNull(),
        F.lit(False),
    )


def players_from_rosters(roster_docs: DataFrame) -> DataFrame:
    """The players table from rosters: per player, the valid entry written last
    (largest seq, then later group, then later position), with its roster's team."""
    entries = flatten_roster(roster_docs).where(roster_entry_is_valid())
    return latest_per_key(entries, "player_id", ["seq", "slot"]).select(*PLAYER_COLUMNS)


def invalid_roster_entries(roster_docs: DataFrame) -> DataFrame:
    """Roster entries that miss an id, a position or a name, for quarantine."""
    return flatten_roster(roster_docs).where(~roster_entry_is_valid())


def classify_players(appearing: DataFrame, players: DataFrame) -> DataFrame:
    """(player_id, status) for appearing player ids: 'known' when already in
    `players`, else 'new'."""
    known = players.select("player_id").distinct().withColumn("_known", F.lit(True))
    j = appearing.select("player_id").distinct().join(known, "player_id", "left")
    return j.select(
        "player_id",
        F.when(F.col("_known"), F.lit("known")).otherwise(F.lit("new")).alias("status"),
    )


def sync_players(players: DataFrame, updates: DataFrame) -> DataFrame:
    """The players table after replacing or inserting every updated player row
    exactly as given, nulls included."""
    return upsert_replace(players, updates.select(*PLAYER_COLUMNS), ["player_id"])


__all__ = [
    "arr",
    "classify_players",
    "invalid_roster_entries",
    "players_from_rosters",
    "sync_players",
    "team_is_valid",
    "teams_from_documents",
    "upsert_replace",
    "upsert_update",
]
