"""The game load as a DataFrame plan.

Given landed documents and the set of game ids to load, this module builds the
five game tables, the players to update and the rejected games, all lazily.
The jobs in `puckflow.plans.jobs` write the result through the warehouse; the
reports run the same plan without writing when they only need the rows.

Plan shape: the latest document per game is found once per feed (a narrow
max-seq aggregate plus a semi-join), the wanted ids are semi-joined in, and
every table is then a projection or a per-game aggregation of those
documents. The id lists and per-key winners are one row per game, so adaptive
execution broadcasts them while they are small and falls back to a
sort-merge join when they are not.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from puckflow.functions import arr, iso_date
from puckflow.operators.credits import play_credits, play_totals, skater_game_stats, slim_play_docs
from puckflow.operators.flatten import (
    PLAYER_COLUMNS,
    assists_table,
    build_games,
    flatten_assists,
    flatten_goalies,
    flatten_goals,
    profile_columns,
    flatten_skaters,
    lineup_players,
)
from puckflow.operators.latest import latest_per_key
from puckflow.schemas import columns


@dataclass
class GameDocs:
    """The winning box score, play and story document of every game."""

    box: DataFrame
    plays: DataFrame
    stories: DataFrame

    @classmethod
    def latest(cls, boxscores: DataFrame, plays: DataFrame, stories: DataFrame) -> "GameDocs":
        """Winning documents of every game; play documents keep only the
        fields the credit rules read."""
        return cls(
            latest_per_key(boxscores, "id"),
            latest_per_key(slim_play_docs(plays), "game_id"),
            latest_per_key(stories, "game_id"),
        )


@dataclass
class GameTables:
    """The five per-game tables of one load. `assists` keeps game_id so that a
    reload can replace a game's rows as a whole."""

    games: DataFrame
    goals: DataFrame
    assists: DataFrame
    skater_game_stats: DataFrame
    goalie_game_stats: DataFrame

    def items(self):
        return [(f.name, getattr(self, f.name)) for f in fields(self)]


def _all_player_ids_present(side: str) -> Column:
    s = F.col(f"playerByGameStats.{side}")
    return (
        s.isNotNull()
        & F.forall(arr(s["forwards"]), lambda x: x["playerId"].isNotNull())
        & F.forall(arr(s["defense"]), lambda x: x["playerId"].isNotNull())
        & F.forall(arr(s["goalies"]), lambda x: x["playerId"].isNotNull())
    )


def valid_boxscore() -> Column:
    """A box score that can be loaded: id, date, both teams, an outcome, both
    line-up sides and every line-up player id present."""
    return F.coalesce(
        F.col("id").isNotNull()
        & F.col("gameDate").isNotNull()
        & F.col("homeTeam.abbrev").isNotNull()
        & F.col("awayTeam.abbrev").isNotNull()
        & F.col("gameOutcome").isNotNull()
        & F.col("playerByGameStats").isNotNull()
        & _all_player_ids_present("homeTeam")
        & _all_player_ids_present("awayTeam"),
        F.lit(False),
    )


def games_before(game_ids: DataFrame, box_latest: DataFrame, cutoff: dt.date) -> DataFrame:
    """(game_id, game_date) of the given games whose latest box score is dated
    strictly before `cutoff`; valid or not."""
    dated = box_latest.select(F.col("id").alias("game_id"), iso_date("gameDate").alias("game_date"))
    dated = dated.where(F.col("game_date") < F.lit(cutoff))
    return dated.join(game_ids.select("game_id"), "game_id", "left_semi")


def dated_before(box_latest: DataFrame, cutoff: dt.date) -> DataFrame:
    """(game_id) of the given box scores dated strictly before `cutoff`."""
    return box_latest.where(iso_date("gameDate") < F.lit(cutoff)).select(F.col("id").alias("game_id"))


def classify_candidates(
    candidates: DataFrame, box_latest: DataFrame, plays: DataFrame, stories: DataFrame
) -> DataFrame:
    """(game_id, loadable, reason) for every candidate game id.

    A game loads when at least one play and one story document have landed for
    it and its latest box score is valid; otherwise the reason names the first
    failure. Arrival needs only the distinct ids of the landed documents.
    """
    box = box_latest.select(F.col("id").alias("game_id"), valid_boxscore().alias("box_ok"))
    has_plays = plays.select("game_id").distinct().withColumn("has_plays", F.lit(True))
    has_story = stories.select("game_id").distinct().withColumn("has_story", F.lit(True))
    c = (
        candidates.select("game_id")
        .join(box, "game_id", "left")
        .join(has_plays, "game_id", "left")
        .join(has_story, "game_id", "left")
    )
    reason = (
        F.when(F.col("box_ok").isNull(), F.lit("no box score"))
        .when(~F.col("box_ok"), F.lit("invalid box score"))
        .when(F.col("has_plays").isNull(), F.lit("no play document"))
        .when(F.col("has_story").isNull(), F.lit("no story document"))
    )
    return c.select("game_id", reason.isNull().alias("loadable"), reason.alias("reason"))


def goals_table(stories: DataFrame) -> DataFrame:
    return flatten_goals(stories).select(*columns("goals"))


def assist_rows(stories: DataFrame) -> DataFrame:
    assists = assists_table(flatten_assists(stories))
    return assists.select("player_id", "goal_id", "assist_type", "game_id")


def skater_table(box: DataFrame, plays: DataFrame) -> DataFrame:
    totals = play_totals(play_credits(plays))
    return skater_game_stats(flatten_skaters(box), totals).select(*columns("skater_game_stats"))


def build_game_tables(docs: GameDocs) -> GameTables:
    """The five game tables from the latest documents of the games to load."""
    return GameTables(
        games=build_games(docs.box).select(*columns("games")),
        goals=goals_table(docs.stories),
        assists=assist_rows(docs.stories),
        skater_game_stats=skater_table(docs.box, docs.plays),
        goalie_game_stats=flatten_goalies(docs.box).select(*columns("goalie_game_stats")),
    )


def appearing_players(box_latest: DataFrame) -> DataFrame:
    """Distinct player ids in the line-ups of the given box scores."""
    return lineup_players(box_latest).select("player_id").where(F.col("player_id").isNotNull()).distinct()


def named_profiles(profile_docs: DataFrame) -> DataFrame:
    """The profiles that can update a player: those with both names."""
    return profile_docs.where(F.col("firstName.default").isNotNull() & F.col("lastName.default").isNotNull())


def profile_updates(latest: DataFrame) -> DataFrame:
    """Player rows to write from the latest named profile of each player, nulls included."""
    return profile_columns(latest).select(*PLAYER_COLUMNS)


@dataclass
class FeedDocs:
    """Landed box score, play and story documents (all of them, or a subset)."""

    boxscores: DataFrame
    plays: DataFrame
    stories: DataFrame
