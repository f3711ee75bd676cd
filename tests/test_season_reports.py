"""Ratings, forecasts, chances and plans on rows written for the tests. All teams, players
and shots are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from puckflow.operators import chances
from puckflow.operators.goals import scoring_summary
from puckflow.operators.standings import division_race, team_ratings
from puckflow.plans.incremental import fetch_plan
from puckflow.schemas import feed_schema, table_schema
from puckflow.sources.landed import Landing
from tests import golden


def _table(spark, name: str, rows: list[dict]):
    return spark.createDataFrame([{c: r.get(c) for c in table_schema(name).names} for r in rows], table_schema(name))


def _played(spark, results):
    """Games and scores of (home, away, home score, away score, overtime)."""
    day = dt.date(2025, 10, 1)
    games = [{"game_id": i, "game_date": day, "home_team_abbrev": r[0], "away_team_abbrev": r[1], "ot": r[4]} for i, r in enumerate(results)]
    scores = spark.createDataFrame([(i, r[2], r[3]) for i, r in enumerate(results)], "game_id bigint, home_score int, away_score int")
    return _table(spark, "games", games), scores


def test_ratings_solve_their_own_definition(spark):
    draw = random.Random(3)
    groups = ["ABCDE", "XY", "PQ"]
    results = [(*draw.sample(group, 2), draw.randrange(6), draw.randrange(6), False) for group in groups[:2] for _ in range(12)]
    results += [("P", "Q", 2, 2, False), ("A", "A", 5, 1, False)]
    found = {r.team_abbrev: r for r in team_ratings(*_played(spark, results)).collect()}
    for team, row in found.items():
        own = [(h, a, x - y) for h, a, x, y, _ in results if h != a and team == h]
        own += [(a, h, y - x) for h, a, x, y, _ in results if h != a and team == a]
        assert row.games == len(own) and row.season == 2025
        assert row.rating == pytest.approx(sum(d + found[other].rating for _, other, d in own) / len(own), abs=1e-9)
    for group in groups:
        assert sum(found[t].rating * found[t].games for t in group if t in found) == pytest.approx(0, abs=1e-9)
    assert found["P"].rating == found["Q"].rating == 0
    swapped = [(a, h, y, x, ot) for h, a, x, y, ot in results]
    for r in team_ratings(*_played(spark, swapped)).collect():
        assert r.rating == pytest.approx(found[r.team_abbrev].rating, abs=1e-12)


def test_race_for_three_places(spark):
    # A to D have 4, 2, 2 and 1 points; B still meets D and the unknown Z.
    results = [("A", "Z", 3, 1, False), ("A", "D", 3, 2, True), ("B", "Z", 1, 0, False), ("Z", "C", 1, 2, False), ("A", "B", 1, 1, False)]
    games, scores = _played(spark, results)
    teams = _table(spark, "teams", [{"team_abbrev": t, "division": "East"} for t in "ABCD"] + [{"team_abbrev": "E", "division": "West"}])
    ids = spark.createDataFrame([(i,) for i in (0, 1, 2, 3, 4, 10, 11, 12, 13)], "game_id bigint")
    box = [(10, "B", "D"), (11, "Z", "B"), (12, None, "A"), (14, "A", "B")]
    box = spark.createDataFrame(box, "game_id bigint, home_team_abbrev string, away_team_abbrev string")
    found = {r.team_abbrev: r for r in division_race(teams, ids, games, scores, box).collect()}
    assert {t: (r.points, r.games_left) for t, r in found.items()} == {"A": (4, 0), "B": (2, 2), "C": (2, 0), "D": (1, 1)}
    # Of four decided games two were home wins, one a home win in overtime, one an away win.
    assert found["B"].expected_points == pytest.approx(2 + 1.5 + 0.75) and found["D"].expected_points == pytest.approx(1 + 0.25 + 0.5)
    # With 3 points after an away win (1/4) D passes C; with 2 after a loss in overtime (1/4)
    # it is level with C, behind A and B.
    assert found["D"].top_three_chance == pytest.approx(0.25 + 0.25 * 0.5, abs=0.01)
    assert sum(r.top_three_chance for r in found.values()) == pytest.approx(3)


def _shots(spark, games: dict[int, list[dict]]):
    docs = [{"game_id": g, "plays": plays, "seq": g} for g, plays in games.items()]
    return chances.shot_plays(spark.createDataFrame(docs, feed_schema("play")))


def test_chances_follow_the_kind_of_shot_but_not_the_own_game(spark):
    draw = random.Random(4)

    def shot(event, near):
        scored = draw.random() < (0.3 if near else 0.03)
        player = {"scoringPlayerId": 1} if scored else {"shootingPlayerId": 2}
        return golden.play(event, "goal" if scored else "missed-shot", shotType="wrist", xCoord=85 if near else -30, yCoord=3, **player)

    games = {g: [shot(e, e % 2 == 0) for e in range(40)] for g in range(40)}
    games[3] += [golden.play(0, "shot-on-goal", shootingPlayerId=9), golden.play(None, "goal"), golden.play(77, "Goal"), golden.play(78, "goal")]
    found = {(r.game_id, r.event_id): r for r in chances.expected_goals(_shots(spark, games)).collect()}
    assert len(found) == 40 * 40 + 1 and all(0 < r.xg < 1 for r in found.values())
    assert found[3, 0].player_id == 9 and found[3, 78].player_id is None and found[3, 78].is_goal
    for g in range(40):
        assert found[g, 2].xg > 3 * found[g, 1].xg and found[g, 2].xg == found[g, 4].xg
    goals = sum(r.is_goal for r in found.values())
    assert sum(r.xg for r in found.values()) == pytest.approx(goals, rel=0.05)

    games[5] = [dict(p, typeDescKey="goal") for p in games[5]]
    again = {r.event_id: r.xg for r in chances.expected_goals(_shots(spark, games)).where("game_id = 5").collect()}
    assert all(xg == pytest.approx(found[5, e].xg, abs=1e-9) for e, xg in again.items())
    one = chances.expected_goals(_shots(spark, {1: [golden.play(1, "goal")]})).collect()
    assert len(one) == 1 and 0 < one[0].xg < 1
    assert chances.expected_goals(_shots(spark, {1: []})).count() == 0


def test_scores_go_up_goal_by_goal(spark):
    def goal(event, player, period, clock):
        return {"goal_id": f"1_{event}", "game_id": 1, "player_id": player, "period": period, "time_in_period": clock, "goal_type": "ev"}

    goals = [goal(9, 1, 1, "9:59"), goal(10, 2, 1, "10:00"), goal(7, 1, 1, "late"), goal(30, 1, 2, "00:05"), goal(31, 5, 2, "00:05"), goal(40, 2, None, "00:01")]
    games = [{"game_id": 1, "game_date": dt.date(2025, 10, 1), "home_team_abbrev": "AAA", "away_team_abbrev": "BBB"}]
    lines = [{"game_id": 1, "player_id": p, "team_abbrev": t} for p, t in ((1, "AAA"), (2, "BBB"))]
    players = [{"player_id": 1, "first_name": "Ann", "last_name": "Ames "}, {"player_id": 2, "first_name": "Bo", "last_name": "Bell"}]
    told = [golden.goal(30, 1, assists=[2, 8, 2]), golden.goal(9, 1)]
    stories = spark.createDataFrame([{"game_id": 1, "summary": {"scoring": [{"goals": told}]}, "seq": 1}], feed_schema("story"))
    tables = [_table(spark, n, r) for n, r in (("goals", goals), ("games", games), ("skater_game_stats", lines), ("players", players))]
    found = {r.goal_id: r for r in scoring_summary(*tables, stories).collect()}
    score = {g: (r.home_score, r.away_score, r.winning_goal) for g, r in found.items()}
    assert score == {
        "1_9": (1, 0, False), "1_10": (1, 1, False), "1_7": (2, 1, False), "1_30": (3, 1, True), "1_31": (3, 1, False), "1_40": (3, 2, False),
    }
    assert found["1_30"].assists == ["Bo Bell", None] and found["1_9"].assists == []
    assert found["1_9"].scorer == "Ann Ames " and found["1_31"].scorer is None


def test_plan_asks_only_for_what_is_missing(spark):
    late = {"schedule_date": "2025-10-09", "games": None, "seq": 99}
    landing = golden.write_landing(spark, {"schedule": [late], "profile": []})
    plan = fetch_plan(Landing(spark, landing), dt.date(2025, 10, 7), dt.date(2025, 10, 10)).collect()
    assert {(r.doc_key, r.reason) for r in plan if r.feed == "schedule"} == {("2025-10-08", "missing"), ("2025-10-09", "invalid")}
    assert {r.reason for r in plan if r.feed == "profile"} == {"missing"}
    whole = fetch_plan(Landing(spark, golden.write_landing(spark)), dt.date(2025, 10, 7), dt.date(2025, 10, 11)).collect()
    assert {tuple(r) for r in whole} == {
        ("boxscore", "103", "invalid"), ("play", "103", "missing"), ("story", "103", "missing"),
        *[("profile", player, "missing") for player in ("1", "2", "3", "8", "9")],
    }
