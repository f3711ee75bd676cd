"""Reports over the loaded tables and audits of the landed feeds.

All are aggregations keyed by game, team, player or position, planned as
partial plus final hash aggregates. Approximate measures use Spark's
mergeable sketches (HyperLogLog++ and the percentile summary), so a hot group
is combined map-side like any other aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from puckflow.functions import (
    POWER_PLAY_LABELS,
    SHORT_HANDED_LABELS,
    arr,
    goal_type,
    is_label,
    season_of_date,
    toi_form,
    toi_seconds,
)
from puckflow.operators.flatten import PLAYER_COLUMNS, goal_strengths, profile_columns
from puckflow.operators.latest import latest_per_key
from puckflow.operators.ordered import greatest_before, longest_runs
from puckflow.operators.summary import rank_rows


def game_scores(games: DataFrame, goals: DataFrame, skater_game_stats: DataFrame) -> DataFrame:
    """(game_id, home_score, away_score) per games row: goals whose scorer has a
    skater line in that game for the home or away team. A scorer without a line
    counts for neither side."""
    lines = skater_game_stats.select("game_id", "player_id", "team_abbrev").distinct()
    scored = goals.select("game_id", "player_id").join(lines, ["game_id", "player_id"])
    per_team = scored.groupBy("game_id", "team_abbrev").agg(F.count(F.lit(1)).alias("n"))
    g = games.select("game_id", "home_team_abbrev", "away_team_abbrev")
    home = per_team.select(
        "game_id", F.col("team_abbrev").alias("home_team_abbrev"), F.col("n").alias("home_score")
    )
    away = per_team.select(
        "game_id", F.col("team_abbrev").alias("away_team_abbrev"), F.col("n").alias("away_score")
    )
    j = g.join(home, ["game_id", "home_team_abbrev"], "left").join(
        away, ["game_id", "away_team_abbrev"], "left"
    )
    return j.select(
        "game_id",
        F.coalesce("home_score", F.lit(0)).cast("int").alias("home_score"),
        F.coalesce("away_score", F.lit(0)).cast("int").alias("away_score"),
    )


def team_records(games: DataFrame, scores: DataFrame) -> DataFrame:
    """Per team and season: games, wins, regulation losses, overtime losses and
    points (2 per win, 1 per overtime loss). Ties are games without a result."""
    g = games.select("game_id", "game_date", "home_team_abbrev", "away_team_abbrev", "ot").join(
        scores.select("game_id", "home_score", "away_score"), "game_id"
    )
    sides = F.array(
        F.struct(
            F.col("home_team_abbrev").alias("team_abbrev"),
            F.col("home_score").alias("own"),
            F.col("away_score").alias("opp"),
        ),
        F.struct(
            F.col("away_team_abbrev").alias("team_abbrev"),
            F.col("away_score").alias("own"),
            F.col("home_score").alias("opp"),
        ),
    )
    rows = g.select(season_of_date("game_date").alias("season"), "ot", F.inline(sides))
    lost = F.col("own") < F.col("opp")
    out = rows.groupBy("team_abbrev", "season").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("own") > F.col("opp")).alias("wins"),
        F.count_if(lost & ~F.col("ot")).alias("losses"),
        F.count_if(lost & F.col("ot")).alias("ot_losses"),
    )
    return out.withColumn("points", 2 * F.col("wins") + F.col("ot_losses")).select(
        "team_abbrev", F.col("season").cast("int"), "games", "wins", "losses", "ot_losses", "points"
    )


def goalie_summary(goalie_game_stats: DataFrame) -> DataFrame:
    """Per goalie: appearances, starts, saves, goals allowed, shots against and
    save percentage (null without shots against)."""
    s = goalie_game_stats.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if("started").alias("starts"),
        F.sum("saves").cast("bigint").alias("saves"),
        F.sum("goals_allowed").cast("bigint").alias("goals_allowed"),
        F.sum("shots_against").cast("bigint").alias("shots_against"),
    )
    return s.withColumn(
        "save_pct",
        F.when(F.col("shots_against") != 0, F.col("saves").cast("double") / F.col("shots_against")),
    )


def player_game_log(
    skater_game_stats: DataFrame, games: DataFrame, goals: DataFrame, assists: DataFrame
) -> DataFrame:
    """One line per skater and game: date, team, goals, assists, points, shots,
    time on ice and penalty minutes. `assists` must carry game_id."""
    g = goals.groupBy("player_id", "game_id").agg(F.count(F.lit(1)).alias("goals"))
    a = assists.groupBy("player_id", "game_id").agg(F.count(F.lit(1)).alias("assists"))
    j = (
        skater_game_stats.join(g, ["player_id", "game_id"], "left")
        .join(a, ["player_id", "game_id"], "left")
        .join(games.select("game_id", "game_date"), "game_id", "left")
    )
    goals_c = F.coalesce("goals", F.lit(0)).cast("bigint")
    assists_c = F.coalesce("assists", F.lit(0)).cast("bigint")
    return j.select(
        "player_id",
        "game_id",
        "game_date",
        "team_abbrev",
        goals_c.alias("goals"),
        assists_c.alias("assists"),
        (goals_c + assists_c).alias("points"),
        "shots",
        "toi",
        "penalty_minutes",
    )


def team_game_totals(skater_game_stats: DataFrame) -> DataFrame:
    """Per game and team: skater lines and sums of their counters."""
    cols = ["shots", "hits", "blocks", "penalty_minutes", "faceoff_wins", "faceoff_losses"]
    return skater_game_stats.groupBy("game_id", "team_abbrev").agg(
        F.count(F.lit(1)).alias("skaters"), *[F.sum(c).cast("bigint").alias(c) for c in cols]
    )


def player_team_history(
    skater_game_stats: DataFrame, goalie_game_stats: DataFrame, games: DataFrame
) -> DataFrame:
    """Per player and team actually played for: games and first and last game dates."""
    lines = skater_game_stats.select("player_id", "team_abbrev", "game_id").union(
        goalie_game_stats.select("player_id", "team_abbrev", "game_id")
    )
    dated = lines.join(games.select("game_id", "game_date"), "game_id")
    return dated.groupBy("player_id", "team_abbrev").agg(
        F.count_distinct("game_id").alias("games"),
        F.min("game_date").alias("first_game_date"),
        F.max("game_date").alias("last_game_date"),
    )


def toi_quantiles(
    skater_game_stats: DataFrame, players: DataFrame, accuracy: int = 10000
) -> DataFrame:
    """Per position: exact line count and approximate median and 90th percentile
    of time on ice (rank error at most rows / accuracy)."""
    pos = players.where(F.col("position_code").isNotNull()).select("player_id", "position_code")
    j = skater_game_stats.select("player_id", "toi").join(pos, "player_id")
    return j.groupBy("position_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("toi", 0.5, accuracy).cast("int").alias("p50"),
        F.percentile_approx("toi", 0.9, accuracy).cast("int").alias("p90"),
    )


def approx_players_per_team(skater_game_stats: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per team: exact line count and approximate distinct skaters (HyperLogLog++)."""
    return skater_game_stats.groupBy("team_abbrev").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("player_id", rsd).cast("double").alias("players"),
    )


def goal_type_labels(
    story_latest: DataFrame,
    power_play=POWER_PLAY_LABELS,
    short_handed=SHORT_HANDED_LABELS,
) -> DataFrame:
    """Per raw strength spelling (null included): its stored goal type, how many
    goals use it and which measure counts it."""
    s = goal_strengths(story_latest).groupBy("strength").agg(F.count(F.lit(1)).alias("goals"))
    t = goal_type("strength")
    return s.select(
        "strength",
        t.alias("goal_type"),
        "goals",
        F.when(is_label(t, power_play), F.lit("power_play"))
        .when(is_label(t, short_handed), F.lit("short_handed"))
        .otherwise(F.lit("other"))
        .alias("counted_as"),
    )


def toi_formats(box_latest: DataFrame) -> DataFrame:
    """Per written form of skater time on ice: entries and total converted seconds."""
    stats = F.col("playerByGameStats")
    toi = F.concat(
        arr(stats["homeTeam"]["forwards"]["toi"]),
        arr(stats["homeTeam"]["defense"]["toi"]),
        arr(stats["awayTeam"]["forwards"]["toi"]),
        arr(stats["awayTeam"]["defense"]["toi"]),
    )
    t = box_latest.select(F.explode(toi).alias("toi"))
    return t.groupBy(toi_form("toi").alias("form")).agg(
        F.count(F.lit(1)).alias("entries"), F.sum(toi_seconds("toi")).cast("bigint").alias("total_seconds")
    )


# Profile attributes compared by the change log, in report order.
PROFILE_ATTRIBUTES = [
    ("position", "position"),
    ("firstName", "firstName.default"),
    ("lastName", "lastName.default"),
    ("shootsCatches", "shootsCatches"),
    ("currentTeamAbbrev", "currentTeamAbbrev"),
    ("birthDate", "birthDate"),
    ("heightInInches", "heightInInches"),
    ("weightInPounds", "weightInPounds"),
    ("sweaterNumber", "sweaterNumber"),
    ("birthCountry", "birthCountry"),
    ("headshot", "headshot"),
]


def profile_changes(spark: SparkSession, profile_docs: DataFrame) -> DataFrame:
    """Each profile document whose attributes differ (null equal to null) from
    the same player's previous distinct document, with the changed names.

    Documents are numbered 1..n in (player_id, seq) order by a distributed sort,
    and each is equi-joined to the document numbered one less. A player with
    a large share of all documents is spread over many sort ranges, so no task
    holds one player's whole history and no pairs are formed.
    """
    docs = profile_docs.dropDuplicates(["seq"]).select(
        "player_id", "seq", "landed_at", *[F.col(src).alias(name) for name, src in PROFILE_ATTRIBUTES]
    )
    numbered = rank_rows(spark, docs, [F.asc("player_id"), F.asc("seq")], "pos")
    prev = numbered.select(
        (F.col("pos") + 1).alias("pos"),
        F.col("player_id").alias("prev_player_id"),
        *[F.col(name).alias(f"prev_{name}") for name, _ in PROFILE_ATTRIBUTES],
    )
    j = numbered.join(prev, "pos").where(F.col("player_id") == F.col("prev_player_id"))
    changed = F.array_compact(
        F.array(
            *[
                F.when(~F.col(name).eqNullSafe(F.col(f"prev_{name}")), F.lit(name))
                for name, _ in PROFILE_ATTRIBUTES
            ]
        )
    )
    out = j.select("player_id", "seq", "landed_at", changed.alias("changed"))
    return out.where(F.size("changed") > 0)


def goalie_game_log(goalie_game_stats: DataFrame, games: DataFrame) -> DataFrame:
    """One line per goalie and game: date, team, saves, goals allowed, shots against and
    whether the game went to overtime."""
    lines = goalie_game_stats.join(games.select("game_id", "game_date", "ot"), "game_id")
    return lines.select("player_id", "game_id", "game_date", "team_abbrev", "saves", "goals_allowed", "shots_against", "ot")


def team_special_teams(games: DataFrame, goals: DataFrame, skater_game_stats: DataFrame) -> DataFrame:
    """Power-play and short-handed goals for and against, per team and season.

    A goal belongs to the team of its scorer's skater line; one whose scorer has no line
    counts for nobody. Goals are counted per game and team before they meet the games.
    """
    special = {"power_play_goals": is_label("goal_type", POWER_PLAY_LABELS), "short_handed_goals": is_label("goal_type", SHORT_HANDED_LABELS)}
    lines = skater_game_stats.select("game_id", "player_id", "team_abbrev").distinct()
    scored = goals.where(special["power_play_goals"] | special["short_handed_goals"]).join(lines, ["game_id", "player_id"])
    scored = scored.groupBy("game_id", "team_abbrev").agg(*[F.count_if(c).alias(name) for name, c in special.items()])
    by_team = scored.groupBy("game_id").agg(F.map_from_entries(F.collect_list(F.struct("team_abbrev", F.struct(*special)))).alias("scored"))
    home, away = F.col("home_team_abbrev"), F.col("away_team_abbrev")
    sides = F.array(*[F.struct(a.alias("team_abbrev"), b.alias("other")) for a, b in ((home, away), (away, home))])
    rows = games.select("game_id", season_of_date("game_date").cast("int").alias("season"), F.inline(sides)).join(by_team, "game_id", "left")

    def total(side: str, name: str) -> Column:
        return F.sum(F.coalesce(F.try_element_at("scored", F.col(side))[name], F.lit(0))).cast("bigint")

    return rows.groupBy("team_abbrev", "season").agg(
        *[total(side, name).alias(f"{name}_{end}") for name in special for side, end in (("team_abbrev", "for"), ("other", "against"))]
    )


def player_points_streaks(game_log: DataFrame) -> DataFrame:
    """(player_id, longest_streak): each skater's longest run of own games with a point."""
    runs = longest_runs(game_log, "player_id", ["game_date", "game_id"], F.col("points") >= 1)
    return runs.withColumnRenamed("longest", "longest_streak")


def _named_profiles(profile_docs: DataFrame) -> DataFrame:
    return profile_docs.where(F.col("firstName.default").isNotNull() & F.col("lastName.default").isNotNull())


def player_profile_at_game(
    skater_game_stats: DataFrame, goalie_game_stats: DataFrame, games: DataFrame, profile_docs: DataFrame
) -> DataFrame:
    """Everyone in a line-up with the newest profile that had landed, with both names,
    before the day of the game (UTC) began; later profiles never change a row."""
    lineup = skater_game_stats.select("player_id", "game_id").union(goalie_game_stats.select("player_id", "game_id")).distinct()
    lineup = lineup.join(games.select("game_id", "game_date"), "game_id")
    lineup = lineup.withColumn("at", F.to_utc_timestamp(F.col("game_date").cast("timestamp_ntz").cast("timestamp"), "UTC"))
    profiles = _named_profiles(profile_docs)
    known = greatest_before(lineup, profiles.select("player_id", F.col("landed_at").alias("at"), "seq"), "player_id", "at", "seq")
    details = profile_columns(profiles.dropDuplicates(["seq"]))
    whole = known.select("player_id", "game_id", "game_date", "seq").join(details, ["player_id", "seq"], "left")
    return whole.select("player_id", "game_id", "game_date", F.col("seq").alias("profile_seq"), *PLAYER_COLUMNS[1:])


def stale_players(players: DataFrame, profile_docs: DataFrame) -> DataFrame:
    """(player_id, profile_seq, changed): stored players that differ from their newest
    profile with both names, with the names of the differing columns in table order."""
    newest = profile_columns(latest_per_key(_named_profiles(profile_docs), "player_id"))
    newest = newest.select("player_id", F.col("seq").alias("profile_seq"), F.struct(*PLAYER_COLUMNS[1:]).alias("newest"))
    differs = [F.when(~F.col(c).eqNullSafe(F.col(f"newest.{c}")), F.lit(c)) for c in PLAYER_COLUMNS[1:]]
    found = players.join(newest, "player_id").select("player_id", "profile_seq", F.array_compact(F.array(*differs)).alias("changed"))
    return found.where(F.size("changed") > 0)
