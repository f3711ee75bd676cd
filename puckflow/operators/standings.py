"""Teams compared over a season: ratings adjusted for their opponents, and a forecast of
the final standings."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from puckflow.functions import season_of_date

# Points of the home and the away team when a game ends as a home win, a home win in
# overtime, an away win and an away win in overtime.
OUTCOMES = {"home": (2, 0), "home_ot": (2, 1), "away": (0, 2), "away_ot": (1, 2)}
PLAYOFF_PLACES = 3
#: Simulated seasons; a chance has a standard error of at most 0.0016.
BLOCKS, SEASONS_PER_BLOCK = 200, 500


def _both_sides(home: dict[str, Column], away: dict[str, Column]) -> Column:
    return F.inline(F.array(*[F.struct(*[c.alias(name) for name, c in side.items()]) for side in (home, away)]))


def _solve_season(pairs: pd.DataFrame) -> pd.DataFrame:
    """Ratings of one season from its pairs of teams (team, opponent, games, difference)."""
    teams, place = np.unique(pairs["team_abbrev"], return_inverse=True)
    met, gained = np.zeros((len(teams), len(teams))), np.zeros(len(teams))
    met[place, np.searchsorted(teams, pairs["opponent"])] = pairs["games"]
    np.add.at(gained, place, pairs["difference"])
    games = met.sum(axis=1)
    linked, before = (met > 0) | np.eye(len(teams), dtype=bool), 0
    while linked.sum() != before:
        before = linked.sum()
        linked = (linked.astype(float) @ linked) > 0
    # games * rating - the opponents' ratings = goal difference leaves one constant open in
    # each linked group; adding `linked` fixes it, and the second line moves it to its place.
    rating = np.linalg.solve(np.diag(games) - met + linked, gained)
    rating -= (linked @ (rating * games)) / (linked @ games)
    return pd.DataFrame({"team_abbrev": teams, "season": pairs["season"].iloc[0], "games": games.astype("int64"), "rating": rating + 0.0})


def team_ratings(games: DataFrame, scores: DataFrame) -> DataFrame:
    """(team_abbrev, season, games, rating): how many goals a game a team is better than the
    average opponent, whatever schedule it had.

    A rating is the mean, over a team's games, of the goal difference plus the opponent's
    rating. Ratings of teams that games link, directly or through others, add up to 0 when
    weighted by games. Games are added up per pair of teams first, so a season's equations
    are as few as its pairs of teams, however many games there are.
    """
    g = games.select("game_id", "game_date", "home_team_abbrev", "away_team_abbrev").join(scores, "game_id")
    home, away, lead = F.col("home_team_abbrev"), F.col("away_team_abbrev"), F.col("home_score") - F.col("away_score")
    sides = _both_sides(
        {"team_abbrev": home, "opponent": away, "difference": lead}, {"team_abbrev": away, "opponent": home, "difference": -lead}
    )
    rows = g.where(home != away).select(season_of_date("game_date").cast("int").alias("season"), sides)
    pairs = rows.groupBy("season", "team_abbrev", "opponent").agg(F.count("*").alias("games"), F.sum("difference").alias("difference"))
    return pairs.groupBy("season").applyInPandas(_solve_season, "team_abbrev string, season int, games bigint, rating double")


def _simulate(teams: list, pairs: list, chances: list[float]):
    """A function that plays the open games of a season many times over and counts how often
    each team, a (abbreviation, division, points), is among the first of its division.
    Pairs are (home, away, games); a team that is not in `teams` takes no place."""
    places = {team: i for i, (team, _, _) in enumerate(teams)}
    divisions = [np.array([i for i, t in enumerate(teams) if t[1] == d]) for d in {t[1] for t in teams}]
    at_home, away = np.zeros((2, len(pairs), len(teams)))
    for i, (h, a, _) in enumerate(pairs):
        if h in places:
            at_home[i, places[h]] = 1
        if a in places:
            away[i, places[a]] = 1
    count = np.array([n for _, _, n in pairs], dtype="int64")
    earned = np.array(list(OUTCOMES.values()), dtype=float)

    def play(blocks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in (b for batch in blocks for b in batch["id"]):
            draw = np.random.default_rng([2026, int(block)])
            ends = draw.multinomial(count, chances, size=(SEASONS_PER_BLOCK, len(pairs)))
            final = np.array([float(p) for _, _, p in teams]) + (ends @ earned[:, 0]) @ at_home + (ends @ earned[:, 1]) @ away
            final += draw.random(final.shape)  # points are whole numbers, so this only orders equal ones
            first = np.zeros(len(teams), dtype="int64")
            for members in divisions:
                best = np.argsort(-final[:, members], axis=1)[:, :PLAYOFF_PLACES]
                first[members] += np.bincount(best.ravel(), minlength=len(members))
            yield pd.DataFrame({"team_abbrev": [t[0] for t in teams], "first": first})

    return play


def division_race(teams: DataFrame, season_games: DataFrame, games: DataFrame, scores: DataFrame, boxscores: DataFrame) -> DataFrame:
    """(team_abbrev, division, points, games_left, expected_points, top_three_chance) of every
    team with games in a season, whose ids are `season_games`.

    Games in `games` are played; the others are open, between the teams of their box score
    (`boxscores`: game_id, home_team_abbrev, away_team_abbrev), and end as the played ones did
    on average. Expected points are exact; chances come from simulated seasons, played in
    parallel. What a simulation needs, points per stored team and open games per pair of
    them, does not grow with the number of games.
    """
    home, away = F.col("home_team_abbrev"), F.col("away_team_abbrev")
    ends = F.when(F.col("home_score") > F.col("away_score"), F.when(F.col("ot"), "home_ot").otherwise("home"))
    ends = ends.when(F.col("home_score") < F.col("away_score"), F.when(F.col("ot"), "away_ot").otherwise("away"))
    played = games.select("game_id", home, away, "ot").join(season_games, "game_id", "left_semi").join(scores, "game_id")
    played = played.groupBy(home, away, ends.alias("end")).agg(F.count("*").alias("n")).withColumn("open", F.lit(False))
    left = season_games.join(games, "game_id", "left_anti").join(boxscores, "game_id").where(home.isNotNull() & away.isNotNull())
    left = left.groupBy(home, away).agg(F.count("*").alias("n"))
    left = left.select(home, away, F.lit(None).cast("string").alias("end"), "n", F.lit(True).alias("open"))
    # One row per pair of stored teams and outcome, others being one unknown team.
    stored = teams.select("team_abbrev", "division")
    pairs = played.union(left)
    for side in ("home", "away"):
        known = stored.select(F.col("team_abbrev").alias(f"{side}_team_abbrev"), F.col("team_abbrev").alias(side))
        pairs = pairs.join(known, f"{side}_team_abbrev", "left")
    counted = pairs.groupBy("home", "away", "end", "open").agg(F.sum("n").alias("n")).collect()

    ended = {end: sum(r.n for r in counted if r.end == end) for end in OUTCOMES}
    total = sum(ended.values())
    chances = [n / total if total else 1 / len(OUTCOMES) for n in ended.values()]
    mean = [sum(c * points[side] for c, points in zip(chances, OUTCOMES.values())) for side in (0, 1)]
    table: dict[str, list] = {}
    for r in counted:
        for side, team in enumerate((r.home, r.away)):
            if team is not None:
                points, games_left, expected = table.setdefault(team, [0, 0, 0.0])
                won = 0 if r.end is None else OUTCOMES[r.end][side] * r.n
                table[team] = [points + won, games_left + r.open * r.n, expected + won + r.open * r.n * mean[side]]
    spark = teams.sparkSession
    rows = spark.createDataFrame([(t, *v) for t, v in sorted(table.items())], "team_abbrev string, points bigint, games_left bigint, expected_points double")
    rows = rows.join(stored, "team_abbrev")

    contenders = [(r.team_abbrev, r.division, r.points) for r in rows.orderBy("team_abbrev").collect()]
    open_games = sorted(((r.home or "", r.away or "", r.n) for r in counted if r.open))
    play = _simulate(contenders, open_games, chances)
    first = spark.range(BLOCKS).mapInPandas(play, "team_abbrev string, first bigint").groupBy("team_abbrev").agg(F.sum("first").alias("first"))
    chance = F.col("first") / F.lit(BLOCKS * SEASONS_PER_BLOCK)
    return rows.join(first, "team_abbrev").select(
        "team_abbrev", "division", "points", "games_left", "expected_points", chance.alias("top_three_chance")
    )
