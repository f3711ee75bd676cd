"""Goals beyond single tables: who was in net, who scores together, how a game's score went
up, and whether a game's story and its play-by-play agree."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from puckflow.functions import arr, goal_key, toi_form, toi_seconds, whole_number
from puckflow.operators.flatten import flatten_assists

_GOAL_FIELDS = {"eventId": "event_id", "typeDescKey": "kind", "details.scoringPlayerId": "scorer_id", "details.goalieInNetId": "goalie_id"}


def goal_plays(play_docs: DataFrame) -> DataFrame:
    """Play documents with nothing but their goals: game_id, seq and `goals`, an array of
    (event_id, kind, scorer_id, goalie_id) in the order listed. Only these fields are read."""
    fields = F.arrays_zip(*[F.col(f"plays.{field}").alias(name) for field, name in _GOAL_FIELDS.items()])
    return play_docs.select("game_id", "seq", F.filter(fields, lambda play: play["kind"] == "goal").alias("goals"))


def with_goalies(goals: DataFrame, plays: DataFrame) -> DataFrame:
    """The goals with `goalie_id` from the goal plays of their games (one document per
    game, see `goal_plays`); of several plays with a goal's event number the last counts."""
    listed = plays.select("game_id", F.posexplode("goals").alias("place", "play"))
    last = listed.groupBy(goal_key("game_id", "play.event_id").alias("goal_id"))
    last = last.agg(F.max_by("play.goalie_id", "place").alias("goalie_id"))
    return goals.drop("goalie_id").join(last.where("goal_id is not null"), "goal_id", "left")


def scoring_pairs(goals: DataFrame, assists: DataFrame) -> DataFrame:
    """(player_a, player_b, goals): how many goals credit both players, as scorer or for
    an assist. Pairs are formed within each goal's short list of players."""
    credited = goals.select("goal_id", "player_id").union(assists.select("goal_id", "player_id")).dropna()
    lists = credited.groupBy("goal_id").agg(F.sort_array(F.collect_set("player_id")).alias("players"))
    others = lambda place: F.slice("players", place + 2, F.size("players"))
    pairs = F.transform(
        "players", lambda a, place: F.transform(others(place), lambda b: F.struct(a.alias("player_a"), b.alias("player_b")))
    )
    return lists.select(F.inline(F.flatten(pairs))).groupBy("player_a", "player_b").agg(F.count("*").alias("goals"))


def reconcile_goals(stories: DataFrame, plays: DataFrame) -> DataFrame:
    """The goals on which a game's story and its goal plays (see `goal_plays`) differ; both
    hold one document per game.

    Returns game_id, event_id, `finding` ('story_only', 'play_only' or 'scorer'),
    story_player_id and play_player_id. Of entries with one event number in a document
    the last counts; entries without a number are left out.
    """
    told = stories.select("game_id", F.posexplode(F.flatten(F.transform(arr("summary.scoring"), lambda b: arr(b["goals"])))).alias("place", "goal"))
    told = told.select("game_id", F.col("goal.eventId").alias("event_id"), "place", F.col("goal.playerId").alias("player_id"), F.lit(True).alias("story"))
    played = plays.select("game_id", F.posexplode("goals").alias("place", "play"))
    played = played.select("game_id", "play.event_id", "place", F.col("play.scorer_id").alias("player_id"), F.lit(False).alias("story"))

    def last(story: bool):
        own = F.col("story") == story
        return F.max_by(F.when(own, F.struct("player_id")), F.when(own, F.col("place")))

    both = told.union(played).where("event_id is not null").groupBy("game_id", "event_id")
    both = both.agg(last(True).alias("story"), last(False).alias("play"))
    finding = (
        F.when(F.col("play").isNull(), "story_only")
        .when(F.col("story").isNull(), "play_only")
        .when(~F.col("story.player_id").eqNullSafe(F.col("play.player_id")), "scorer")
    )
    found = both.select(
        "game_id", "event_id", finding.alias("finding"),
        F.col("story.player_id").alias("story_player_id"), F.col("play.player_id").alias("play_player_id"),
    )
    return found.where("finding is not null")


def scoring_summary(goals: DataFrame, games: DataFrame, skater_game_stats: DataFrame, players: DataFrame, stories: DataFrame) -> DataFrame:
    """Every goal with the score it led to, its scorer, its assisting players and whether it
    won the game.

    Goals follow each other by period, clock and event number, unknown ones last. A goal
    counts for the team of its scorer's skater line, as in `game_scores`. `stories` (one
    per game) give the order in which assisting players are named; a player who is not in
    `players` is named null.
    """
    names = players.select("player_id", F.concat("first_name", F.lit(" "), "last_name").alias("name"))
    helpers = flatten_assists(stories).groupBy("goal_id", "player_id").agg(F.min("position").alias("position"))
    helpers = helpers.join(names, "player_id", "left").groupBy("goal_id")
    helpers = helpers.agg(F.sort_array(F.collect_list(F.struct("position", "player_id", "name")))["name"].alias("assists"))
    lines = skater_game_stats.groupBy("game_id", "player_id").agg(F.collect_set("team_abbrev").alias("teams"))
    rows = goals.drop("goalie_id").join(games.drop("home_score", "away_score"), "game_id").join(lines, ["game_id", "player_id"], "left")

    clock = F.when(toi_form("time_in_period") == "mm:ss", toi_seconds("time_in_period"))
    number = whole_number(F.substring_index("goal_id", "_", -1))
    whole = Window.partitionBy("game_id")
    so_far = whole.orderBy(*[F.asc_nulls_last(c) for c in (F.col("period"), clock, number)], "goal_id")
    so_far = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for side in ("home", "away"):
        own = F.coalesce(F.array_contains("teams", F.col(f"{side}_team_abbrev")), F.lit(False))
        rows = rows.withColumn(side, own.cast("int"))
    for side in ("home", "away"):
        rows = rows.withColumn(f"{side}_score", F.sum(side).over(so_far).cast("int")).withColumn(f"{side}_final", F.sum(side).over(whole))

    def wins(side: str, other: str):
        return (F.col(side) == 1) & (F.col(f"{side}_score") == F.col(f"{other}_final") + 1)

    rows = rows.withColumn("winning_goal", wins("home", "away") | wins("away", "home"))
    rows = rows.join(names.withColumnRenamed("name", "scorer"), "player_id", "left").join(helpers, "goal_id", "left")
    return rows.select(
        "goal_id", "game_id", "game_date", "home_team_abbrev", "away_team_abbrev", "period", "time_in_period", "goal_type",
        "home_score", "away_score", "winning_goal", "scorer",
        F.coalesce("assists", F.array().cast("array<string>")).alias("assists"), "video_link",
    )
