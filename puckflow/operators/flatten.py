"""Flattening nested feed documents into table rows.

Each function maps landed documents to flat rows with built-in generators
(`explode`, `posexplode`, `inline`) and nested field access, so one document's
arrays are unnested inside the task that read it: no shuffle, no Python.
Functions that work "from the latest document" expect the caller to have
picked the winning document per key with `latest_per_key`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from puckflow.functions import arr, goal_key, goal_type, iso_date, toi_seconds

PLAYER_COLUMNS = [
    "player_id",
    "position_code",
    "first_name",
    "last_name",
    "shoots_catches",
    "current_team_abbrev",
    "birthdate",
    "height_inches",
    "weight_lbs",
    "sweater_number",
    "birth_country",
    "headshot_url",
]


def flatten_teams(team_docs: DataFrame) -> DataFrame:
    """Every landed team document as the five team columns, keyed by seq."""
    return team_docs.dropDuplicates(["seq"]).select(
        "seq",
        F.col("abbr").alias("team_abbrev"),
        F.col("name").alias("team_name"),
        F.col("conference.name").alias("conference"),
        F.col("division.name").alias("division"),
        F.col("logo").alias("logo_url"),
    )


def _player_columns(e: Column, position: str, team: Column) -> list[Column]:
    """The 12 player columns from a roster entry or profile struct."""
    return [
        e["id" if position == "positionCode" else "player_id"].alias("player_id"),
        e[position].alias("position_code"),
        e["firstName"]["default"].alias("first_name"),
        e["lastName"]["default"].alias("last_name"),
        e["shootsCatches"].alias("shoots_catches"),
        team.alias("current_team_abbrev"),
        iso_date(e["birthDate"]).alias("birthdate"),
        e["heightInInches"].alias("height_inches"),
        e["weightInPounds"].alias("weight_lbs"),
        e["sweaterNumber"].alias("sweater_number"),
        e["birthCountry"].alias("birth_country"),
        e["headshot"].alias("headshot_url"),
    ]


def roster_entries(roster_docs: DataFrame) -> DataFrame:
    """One row per roster entry (seq, slot, season, team_abbrev, entry).

    The groups forwards, defensemen and goalies are concatenated in that order,
    an absent group counting as empty; slot is the 0-based position in that
    concatenation, so (seq, slot) orders entries as they were written.
    """
    entries = F.concat(arr("forwards"), arr("defensemen"), arr("goalies"))
    return roster_docs.dropDuplicates(["seq"]).select(
        "seq", "season", "team_abbrev", F.posexplode(entries).alias("slot", "entry")
    )


def flatten_roster(roster_docs: DataFrame) -> DataFrame:
    """One 12-column player row per roster entry, tagged with seq, slot and season."""
    e = roster_entries(roster_docs)
    return e.select(
        "seq",
        F.col("slot").cast("int").alias("slot"),
        "season",
        *_player_columns(F.col("entry"), "positionCode", F.col("team_abbrev")),
    )


def profile_columns(profile_docs: DataFrame) -> DataFrame:
    """Profile documents as seq plus the 12 player columns, one row per input row."""
    row = F.struct(*[F.col(c) for c in profile_docs.columns])
    return profile_docs.select("seq", *_player_columns(row, "position", F.col("currentTeamAbbrev")))


def flatten_profiles(profile_docs: DataFrame) -> DataFrame:
    """Every distinct landed profile as the 12 player columns, keyed by seq."""
    return profile_columns(profile_docs.dropDuplicates(["seq"]))


def build_games(box_latest: DataFrame) -> DataFrame:
    """One games row per latest box score that carries an outcome.

    `ot` is "the last period type is not REG" (a null type counts as not REG)
    and `shootout` is "it is SHO"; a shootout game is therefore also ot.
    """
    t = F.col("gameOutcome.lastPeriodType")
    return box_latest.where(F.col("gameOutcome").isNotNull()).select(
        F.col("id").alias("game_id"),
        iso_date("gameDate").alias("game_date"),
        F.col("homeTeam.abbrev").alias("home_team_abbrev"),
        F.col("awayTeam.abbrev").alias("away_team_abbrev"),
        F.lit(None).cast("int").alias("home_score"),
        F.lit(None).cast("int").alias("away_score"),
        (~t.eqNullSafe(F.lit("REG"))).alias("ot"),
        t.eqNullSafe(F.lit("SHO")).alias("shootout"),
    )


def _sides(box_latest: DataFrame) -> DataFrame:
    """Both line-up sides of every box score with player stats:
    (game_id, team_abbrev, side struct)."""
    stats = F.col("playerByGameStats")
    sides = F.array(
        F.struct(F.col("homeTeam.abbrev").alias("team_abbrev"), stats["homeTeam"].alias("side")),
        F.struct(F.col("awayTeam.abbrev").alias("team_abbrev"), stats["awayTeam"].alias("side")),
    )
    return box_latest.where(stats.isNotNull()).select(
        F.col("id").alias("game_id"), F.inline(sides)
    )


def flatten_skaters(box_latest: DataFrame) -> DataFrame:
    """One line per forward and defenseman of both sides of each latest box score:
    toi in seconds, shots (sog) and plus-minus defaulting to 0, the side's team."""
    lines = _sides(box_latest).select(
        "game_id",
        "team_abbrev",
        F.explode(F.concat(arr("side.forwards"), arr("side.defense"))).alias("s"),
    )
    return lines.select(
        F.col("s.playerId").alias("player_id"),
        "game_id",
        toi_seconds("s.toi").alias("toi"),
        F.coalesce("s.sog", F.lit(0)).alias("shots"),
        F.coalesce("s.plusMinus", F.lit(0)).alias("plus_minus"),
        "team_abbrev",
    )


def flatten_goalies(box_latest: DataFrame) -> DataFrame:
    """One line per goalie of both sides of each latest box score, with
    `started` false and the counters 0 when absent."""
    lines = _sides(box_latest).select(
        "game_id", "team_abbrev", F.explode(arr("side.goalies")).alias("g")
    )
    return lines.select(
        F.col("g.playerId").alias("player_id"),
        "game_id",
        F.coalesce("g.starter", F.lit(False)).alias("started"),
        F.coalesce("g.saves", F.lit(0)).alias("saves"),
        F.coalesce("g.goalsAgainst", F.lit(0)).alias("goals_allowed"),
        F.coalesce("g.shotsAgainst", F.lit(0)).alias("shots_against"),
        "team_abbrev",
    )


def lineup_players(box_latest: DataFrame) -> DataFrame:
    """(game_id, player_id, role) for every line-up entry, goalies included."""
    sides = _sides(box_latest)
    skaters = sides.select(
        "game_id",
        F.explode(F.concat(arr("side.forwards.playerId"), arr("side.defense.playerId"))).alias(
            "player_id"
        ),
        F.lit("skater").alias("role"),
    )
    goalies = sides.select(
        "game_id",
        F.explode(arr("side.goalies.playerId")).alias("player_id"),
        F.lit("goalie").alias("role"),
    )
    return skaters.unionByName(goalies)


def _story_goals(story_latest: DataFrame) -> DataFrame:
    blocks = story_latest.select("game_id", F.explode(arr("summary.scoring")).alias("b"))
    return blocks.select(
        "game_id",
        F.col("b.periodDescriptor.number").alias("period"),
        F.explode(arr("b.goals")).alias("g"),
    )


def flatten_goals(story_latest: DataFrame) -> DataFrame:
    """One goals row per goal of every scoring block, whatever its period."""
    g = _story_goals(story_latest)
    return g.select(
        goal_key("game_id", "g.eventId").alias("goal_id"),
        "game_id",
        F.col("g.playerId").alias("player_id"),
        "period",
        F.col("g.timeInPeriod").alias("time_in_period"),
        goal_type("g.strength").alias("goal_type"),
        F.lit(None).cast("bigint").alias("goalie_id"),
        F.col("g.highlightClipSharingUrl").alias("video_link"),
    )


def goal_strengths(story_latest: DataFrame) -> DataFrame:
    """(game_id, goal_id, strength) with the strength as the feed wrote it."""
    g = _story_goals(story_latest)
    return g.select(
        "game_id", goal_key("game_id", "g.eventId").alias("goal_id"), F.col("g.strength").alias("strength")
    )


def flatten_assists(story_latest: DataFrame) -> DataFrame:
    """One row per listed assist: the first listed is primary, every later one
    (a third included) secondary. Repeats and self-assists are kept."""
    g = _story_goals(story_latest)
    a = g.select(
        "game_id",
        goal_key("game_id", "g.eventId").alias("goal_id"),
        F.posexplode(arr("g.assists")).alias("position", "a"),
    )
    return a.select(
        "game_id",
        "goal_id",
        F.col("position").cast("int").alias("position"),
        F.col("a.playerId").alias("player_id"),
        F.when(F.col("position") == 0, F.lit("primary")).otherwise(F.lit("secondary")).alias(
            "assist_type"
        ),
    )


def assists_table(listed: DataFrame) -> DataFrame:
    """The assists table: one row per (player_id, goal_id); a player listed twice
    on one goal keeps the type of the later position. Keeps game_id."""
    per = listed.groupBy("game_id", "goal_id", "player_id").agg(F.max("position").alias("position"))
    return per.select(
        "game_id",
        "player_id",
        "goal_id",
        F.when(F.col("position") == 0, F.lit("primary")).otherwise(F.lit("secondary")).alias(
            "assist_type"
        ),
    )


def flatten_schedule(schedule_docs: DataFrame) -> DataFrame:
    """Distinct (game_date, game_id) over every schedule document with a games
    list, with the listed game type."""
    g = schedule_docs.where(F.col("games").isNotNull()).select(
        "schedule_date", F.explode("games").alias("g")
    )
    g = g.where(F.col("g.id").isNotNull())
    return g.groupBy(
        iso_date("schedule_date").alias("game_date"), F.col("g.id").alias("game_id")
    ).agg(F.max("g.gameType").alias("game_type"))
