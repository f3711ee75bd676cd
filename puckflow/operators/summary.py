"""Per-player measures and the player summary.

Every fact table is aggregated to one row per player before it is joined to
the players, so no join can multiply a player's facts. Each aggregate is a
partial (map-side) plus final hash aggregate, so a player holding a large
share of the rows costs no more than one row per map task in the shuffle.
The summary then joins one-row-per-player frames on player_id.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from puckflow.functions import POWER_PLAY_LABELS, SHORT_HANDED_LABELS, is_label, whole_number
from puckflow.sources.sinks import materialize

SUMMARY_COLUMNS = [
    "first_name",
    "last_name",
    "team_name",
    "position",
    "weight",
    "height",
    "games_played",
    "goals",
    "assists",
    "power_play_goals",
    "short_handed_goals",
    "power_play_assists",
    "short_handed_assists",
    "penalty_minutes",
    "faceoff_wins",
    "faceoff_losses",
    "hattricks",
    "shots_on_goal",
    "hits",
    "blocks",
]

def goals_per_game(goals: DataFrame) -> DataFrame:
    """(player_id, game_id, goals) for every scorer and game with a goal."""
    return goals.groupBy("player_id", "game_id").agg(F.count(F.lit(1)).alias("goals"))


def games_and_goals(skater_game_stats: DataFrame, goals: DataFrame) -> DataFrame:
    """Distinct games played and distinct goals per player with either."""
    games = skater_game_stats.groupBy("player_id").agg(
        F.count_distinct("game_id").alias("games_played")
    )
    scored = goals.groupBy("player_id").agg(F.count_distinct("goal_id").alias("goals"))
    j = games.join(scored, "player_id", "full")
    return j.select(
        "player_id",
        F.coalesce("games_played", F.lit(0)).alias("games_played"),
        F.coalesce("goals", F.lit(0)).alias("goals"),
    )


def goals_by_strength(
    goals: DataFrame,
    power_play: Sequence[str] = POWER_PLAY_LABELS,
    short_handed: Sequence[str] = SHORT_HANDED_LABELS,
) -> DataFrame:
    """Power-play and short-handed goals per scorer, by exact goal-type label."""
    return goals.groupBy("player_id").agg(
        F.count_if(is_label("goal_type", power_play)).alias("power_play_goals"),
        F.count_if(is_label("goal_type", short_handed)).alias("short_handed_goals"),
    )


def assist_totals(
    assists: DataFrame,
    goals: DataFrame,
    power_play: Sequence[str] = POWER_PLAY_LABELS,
    short_handed: Sequence[str] = SHORT_HANDED_LABELS,
) -> DataFrame:
    """All, power-play and short-handed assists per player, by the assisted
    goal's type. Self-assists count."""
    typed = assists.select("player_id", "goal_id").join(
        goals.select("goal_id", "goal_type"), "goal_id", "left"
    )
    return typed.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("assists"),
        F.count_if(is_label("goal_type", power_play)).alias("power_play_assists"),
        F.count_if(is_label("goal_type", short_handed)).alias("short_handed_assists"),
    )


STAT_SUMS = [
    ("penalty_minutes", "penalty_minutes"),
    ("faceoff_wins", "faceoff_wins"),
    ("faceoff_losses", "faceoff_losses"),
    ("shots", "shots"),
    ("hits", "hits"),
    ("blocks", "blocks"),
]


def stat_totals(skater_game_stats: DataFrame) -> DataFrame:
    """Sums of penalty minutes, faceoffs, shots, hits and blocks per skater."""
    return skater_game_stats.groupBy("player_id").agg(
        *[F.sum(c).cast("bigint").alias(name) for c, name in STAT_SUMS]
    )


def hat_tricks(goals: DataFrame, threshold: int = 3) -> DataFrame:
    """Games with at least `threshold` goals per scorer (0 allowed)."""
    return goals_per_game(goals).groupBy("player_id").agg(
        F.count_if(F.col("goals") >= threshold).alias("hattricks")
    )


def self_assisted_goals(goals: DataFrame, assists: DataFrame) -> DataFrame:
    """Goals whose scorer is also credited with an assist on the same goal."""
    a = assists.select("goal_id", "player_id", "assist_type")
    return goals.select("goal_id", "game_id", "player_id").join(a, ["goal_id", "player_id"]).select(
        "goal_id", "game_id", "player_id", "assist_type"
    )


def assisted_goals_by_type(
    goals: DataFrame,
    assists: DataFrame,
    power_play: Sequence[str] = POWER_PLAY_LABELS,
    short_handed: Sequence[str] = SHORT_HANDED_LABELS,
) -> DataFrame:
    """Per scorer, own goals that anyone assisted, in total and by type."""
    assisted_ids = assists.select("goal_id").distinct().withColumn("_assisted", F.lit(True))
    flagged = goals.select("goal_id", "player_id", "goal_type").join(assisted_ids, "goal_id", "left")
    a = F.coalesce("_assisted", F.lit(False))
    return flagged.groupBy("player_id").agg(
        F.count_if(a).alias("assisted_goals"),
        F.count_if(a & is_label("goal_type", power_play)).alias("assisted_power_play_goals"),
        F.count_if(a & is_label("goal_type", short_handed)).alias("assisted_short_handed_goals"),
    )


def player_team_names(players: DataFrame, teams: DataFrame) -> DataFrame:
    """Every player with the current team's name (null when the abbreviation is
    null or matches no team byte for byte)."""
    t = teams.select(F.col("team_abbrev").alias("_abbr"), "team_name")
    j = players.join(t, players["current_team_abbrev"] == t["_abbr"], "left")
    return j.drop("_abbr")


def player_lookup(players: DataFrame, lookups: DataFrame) -> DataFrame:
    """(lookup, first_name, last_name) for every lookup text that is decimal
    digits equal to a player id; other texts match nothing and raise nothing."""
    l = lookups.select("lookup", whole_number("lookup").alias("player_id"))
    p = players.select("player_id", "first_name", "last_name")
    return l.join(p, "player_id").select("lookup", "first_name", "last_name")


def player_by_id(players: DataFrame, player_id: str) -> DataFrame:
    """(player_id, first_name, last_name) of the player whose id the text gives in decimal
    digits, or no row. The id is compared as a constant, so that a scan of a stored table
    sorted by id skips the files and row groups that cannot hold it."""
    number = int(player_id) if re.fullmatch("[0-9]+", player_id) else -1
    found = F.col("player_id") == number if 0 <= number < 1 << 63 else F.lit(False)
    return players.where(found).select("player_id", "first_name", "last_name")


def player_summary_by_id(
    players: DataFrame,
    teams: DataFrame,
    skater_game_stats: DataFrame,
    goals: DataFrame,
    assists: DataFrame,
    power_play: Sequence[str] = POWER_PLAY_LABELS,
    short_handed: Sequence[str] = SHORT_HANDED_LABELS,
) -> DataFrame:
    """The 20 summary columns plus player_id, one row per non-goalie player.

    Non-goalies are players whose position is known and not 'G'. Counts are 0
    when a player has no facts; stat sums stay null without skater rows.
    """
    skaters = players.where(F.col("position_code") != F.lit("G"))
    named = player_team_names(skaters, teams)
    games = skater_game_stats.groupBy("player_id").agg(
        F.count_distinct("game_id").alias("games_played"),
        *[F.sum(c).cast("bigint").alias(c) for c in STAT_SUMS_ORDER],
    )
    per_game = goals_per_game(goals.select("player_id", "game_id"))
    scored = goals.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("goals"),
        F.count_if(is_label("goal_type", power_play)).alias("power_play_goals"),
        F.count_if(is_label("goal_type", short_handed)).alias("short_handed_goals"),
    )
    tricks = per_game.groupBy("player_id").agg(F.count_if(F.col("goals") >= 3).alias("hattricks"))
    helped = assist_totals(assists, goals, power_play, short_handed)
    j = (
        named.join(games, "player_id", "left")
        .join(scored, "player_id", "left")
        .join(helped, "player_id", "left")
        .join(tricks, "player_id", "left")
    )
    def zero(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    return j.select(
        "player_id",
        "first_name",
        "last_name",
        "team_name",
        F.col("position_code").alias("position"),
        F.col("weight_lbs").alias("weight"),
        F.col("height_inches").alias("height"),
        zero("games_played"),
        zero("goals"),
        zero("assists"),
        zero("power_play_goals"),
        zero("short_handed_goals"),
        zero("power_play_assists"),
        zero("short_handed_assists"),
        "penalty_minutes",
        "faceoff_wins",
        "faceoff_losses",
        zero("hattricks"),
        F.col("shots").alias("shots_on_goal"),
        "hits",
        "blocks",
    )


STAT_SUMS_ORDER = ["penalty_minutes", "faceoff_wins", "faceoff_losses", "shots", "hits", "blocks"]

def summary_order():
    """Summary order: goals descending, then last and first name bytewise, then id."""
    return [F.desc("goals"), F.asc("last_name"), F.asc("first_name"), F.asc("player_id")]


def player_summary(*tables, **labels) -> DataFrame:
    """The player summary in summary order, without player_id. Arguments as
    for `player_summary_by_id`."""
    return player_summary_by_id(*tables, **labels).orderBy(*summary_order()).select(*SUMMARY_COLUMNS)


def restrict_to_season(df: DataFrame, season: int) -> DataFrame:
    """Facts of games of one season (the game id's leading four digits), as a range
    of ids that a scan can be narrowed to."""
    return df.where(F.col("game_id").between(season * 10**8, (season + 1) * 10**8 - 1))


def player_season_summary(
    players: DataFrame,
    teams: DataFrame,
    skater_game_stats: DataFrame,
    goals: DataFrame,
    assists: DataFrame,
    season: int,
    **labels,
) -> DataFrame:
    """The summary over one season's facts, every non-goalie kept; assists
    must carry game_id."""
    s = player_summary_by_id(
        players,
        teams,
        restrict_to_season(skater_game_stats, season),
        restrict_to_season(goals, season),
        restrict_to_season(assists, season),
        **labels,
    )
    return s.orderBy(*summary_order()).select(F.lit(season).alias("season"), *SUMMARY_COLUMNS)


def rank_rows(spark: SparkSession, df: DataFrame, order, rank_col: str = "rank") -> DataFrame:
    """Number rows 1..n in a total order without moving them to one task.

    The rows are range-partitioned and sorted (a global sort), each row takes
    its partition number and position from `monotonically_increasing_id`, the
    tagged rows are written once to the shared folder so those numbers stay
    fixed if a task is re-run, and a prefix sum over the per-partition counts
    (one row per partition, a bound set by the partition count) turns
    positions into ranks.
    """
    tagged = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    tagged = materialize(spark, tagged, "ranked")
    tagged = tagged.withColumn("_part", F.shiftright("_mid", 33)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    ranked = tagged.join(F.broadcast(offsets), "_part")
    return ranked.withColumn(rank_col, F.col("_offset") + F.col("_pos") + 1).drop(
        "_mid", "_part", "_pos", "_offset"
    )


def ranked_summary(spark: SparkSession, summary_by_id: DataFrame) -> DataFrame:
    """(player_id, rank, first_name, last_name, goals) in summary order."""
    narrow = summary_by_id.select("player_id", "first_name", "last_name", "goals")
    r = rank_rows(spark, narrow, summary_order())
    return r.select("player_id", F.col("rank").cast("int").alias("rank"), "first_name", "last_name", "goals")


def goal_leaders(summary_by_id: DataFrame, top: int = 10) -> DataFrame:
    """The first `top` rows of the summary, numbered. Only they are sorted and
    brought together; the others are dropped where they are."""
    first = summary_by_id.select("player_id", "first_name", "last_name", "goals").orderBy(*summary_order()).limit(top)
    rank = F.row_number().over(Window.orderBy(*summary_order()))
    return first.select(rank.alias("rank"), "player_id", "first_name", "last_name", "goals")
