"""Reports and jobs on rows written by hand. All names and values are made up."""

from __future__ import annotations

import datetime as dt
import json
import random
import tempfile

from pyspark.sql import functions as F

from puckflow import runs
from puckflow.operators import goals as goal_reports
from puckflow.operators.ordered import greatest_before, longest_runs
from puckflow.operators.quality import check_constraints
from puckflow.operators.reports import (
    approx_players_per_team,
    player_profile_at_game,
    stale_players,
    team_special_teams,
    toi_quantiles,
)
from puckflow.plans import jobs
from puckflow.plans.state import load_season, stored_tables
from puckflow.plans.store import new_warehouse
from puckflow.schemas import FEED_TABLES, PRIMARY_KEYS, feed_schema, table_schema
from puckflow.sources.landed import Landing
from tests import golden

AS_OF = dt.date(2025, 10, 10)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _table(spark, name: str, *rows: dict):
    return spark.createDataFrame([{c: r.get(c) for c in table_schema(name).names} for r in rows], table_schema(name))


def test_greatest_before_with_a_key_in_many_ranges(spark):
    draw = random.Random(1)
    facts = [(draw.choice([1, 1, 1, 2, 3]), draw.randrange(2000), n) for n in range(3000)] + [(1, 5, None)]
    points = [(draw.choice([1, 1, 2, 4]), draw.randrange(2000), n) for n in range(500)]
    known = spark.createDataFrame(facts, "player int, at int, seq int")
    found = greatest_before(spark.createDataFrame(points, "player int, at int, game int"), known, "player", "at", "seq")
    want = [(p, at, n, max((s for q, t, s in facts if q == p and t < at and s is not None), default=None)) for p, at, n in points]
    assert _rows(found) == sorted(want, key=repr)


def test_longest_runs_with_a_key_in_many_ranges(spark):
    draw = random.Random(2)
    rows = [(1, n, draw.random() < 0.95) for n in range(3000)] + [(2, n, True) for n in range(900)]
    rows += [(k, n, draw.random() < 0.5) for k in range(3, 40) for n in range(draw.randrange(1, 9))] + [(99, 1, None)]
    want = {}
    for key, _, holds in sorted(rows, key=lambda r: r[:2]):
        best, now = want.get(key, (0, 0))
        now = now + 1 if holds else 0
        want[key] = max(best, now), now
    found = longest_runs(spark.createDataFrame(rows, "k int, n int, holds boolean").repartition(5), "k", ["n"], F.col("holds"))
    assert dict(found.collect()) == {key: best for key, (best, _) in want.items()}


def test_profiles_as_known_before_a_game(spark):
    def profile(seq, landed, player=1, first="Ann", weight=None):
        name = {"default": first}
        return {"player_id": player, "firstName": name, "lastName": {"default": "Ames"}, "weightInPounds": weight, "seq": seq, "landed_at": landed}

    night = dt.datetime(2025, 10, 7, tzinfo=dt.timezone.utc)
    hour = dt.timedelta(hours=1)
    docs = [
        profile(1, night - 30 * hour, weight=180), profile(2, night - hour), profile(3, night, weight=199),
        profile(4, night - hour / 2, first=None, weight=170), profile(5, night + hour, player=2),
    ]
    docs = spark.createDataFrame(docs + docs[:1], feed_schema("profile"))
    games = _table(spark, "games", *[{"game_id": i, "game_date": dt.date(2025, 10, d)} for i, d in ((1, 6), (2, 7), (3, 8))])
    skaters = _table(spark, "skater_game_stats", *[{"player_id": 1, "game_id": i} for i in (1, 2, 3)])
    goalies = _table(spark, "goalie_game_stats", {"player_id": 2, "game_id": 2}, {"player_id": 1, "game_id": 1})
    found = player_profile_at_game(skaters, goalies, games, docs).select("player_id", "game_id", "profile_seq", "last_name", "weight_lbs")
    assert _rows(found) == [(1, 1, 1, "Ames", 180), (1, 2, 2, "Ames", None), (1, 3, 3, "Ames", 199), (2, 2, None, None, None)]
    players = _table(spark, "players", {"player_id": 1, "first_name": "Ann ", "last_name": "Ames", "weight_lbs": 180}, {"player_id": 7})
    assert _rows(stale_players(players, docs)) == [(1, 3, ["first_name", "weight_lbs"])]


def test_pairs_count_each_player_of_a_goal_once(spark):
    goals = _table(spark, "goals", *[{"goal_id": g, "player_id": p} for g, p in (("1_1", 5), ("1_2", 3), ("1_3", 5), (None, 5))])
    helpers = [("1_1", 3), ("1_1", 4), ("1_2", 5), ("1_2", 3), (None, 3)]
    assists = _table(spark, "assists", *[{"goal_id": g, "player_id": p} for g, p in helpers])
    assert _rows(goal_reports.scoring_pairs(goals, assists)) == [(3, 4, 1), (3, 5, 2), (4, 5, 1)]


def test_story_and_plays_are_compared_by_their_last_entries(spark):
    goals = [golden.goal(1, 5), golden.goal(2, 6), golden.goal(2, 7), golden.goal(3, 8), golden.goal(4, None), golden.goal(None, 9)]
    blocks = [{"goals": goals[:4]}, {"goals": None}, {"goals": goals[4:]}]
    stories = spark.createDataFrame([{"game_id": 1, "summary": {"scoring": blocks}, "seq": 1}], feed_schema("story"))
    plays = [
        golden.play(1, "goal", scoringPlayerId=5, goalieInNetId=30), golden.play(2, "goal", scoringPlayerId=7, goalieInNetId=30),
        golden.play(2, "goal", scoringPlayerId=6), golden.play(3, "Goal", scoringPlayerId=8), golden.play(4, "goal"),
        golden.play(6, "goal", scoringPlayerId=1, goalieInNetId=31),
    ]
    plays = goal_reports.goal_plays(spark.createDataFrame([{"game_id": 1, "plays": plays, "seq": 1}], feed_schema("play")))
    found = goal_reports.reconcile_goals(stories, plays)
    assert _rows(found) == [(1, 2, "scorer", 7, 6), (1, 3, "story_only", 8, None), (1, 6, "play_only", None, 1)]
    stored = _table(spark, "goals", *[{"goal_id": g} for g in ("1_1", "1_2", "1_3", "1_6", None)])
    filled = goal_reports.with_goalies(stored, plays).select("goal_id", "goalie_id")
    assert _rows(filled) == sorted([("1_1", 30), ("1_2", None), ("1_3", None), ("1_6", 31), (None, None)], key=repr)


def test_special_teams_count_for_both_sides(spark):
    games = _table(spark, "games", *[{"game_id": i, "game_date": dt.date(2025, m, 1), "home_team_abbrev": "AAA", "away_team_abbrev": "BBB"} for i, m in ((1, 6), (2, 7))])
    lines = _table(spark, "skater_game_stats", {"game_id": 1, "player_id": 1, "team_abbrev": "AAA"}, {"game_id": 1, "player_id": 2, "team_abbrev": "BBB"})
    kinds = [(1, "powerplay"), (1, "powerplay"), (1, "short handed"), (2, "powerplay"), (2, "ev"), (9, "powerplay")]
    goals = _table(spark, "goals", *[{"game_id": 1, "player_id": p, "goal_type": k} for p, k in kinds])
    found = team_special_teams(games, goals, lines)
    assert found.columns[2:] == ["power_play_goals_for", "power_play_goals_against", "short_handed_goals_for", "short_handed_goals_against"]
    assert _rows(found) == [("AAA", 2024, 2, 1, 1, 0), ("AAA", 2025, 0, 0, 0, 0), ("BBB", 2024, 1, 2, 0, 1), ("BBB", 2025, 0, 0, 0, 0)]


def test_constraints_in_one_pass(spark):
    tables = {name: _table(spark, name) for name in PRIMARY_KEYS}
    tables["teams"] = _table(spark, "teams", {"team_abbrev": "AAA", "team_name": "Alphas"}, {"team_abbrev": "AAA"}, {"team_abbrev": "BBB"})
    tables["players"] = _table(spark, "players", {"player_id": 1, "first_name": "A", "last_name": "B", "current_team_abbrev": "CCC"}, {"player_id": 2, "current_team_abbrev": "AAA"})
    tables["assists"] = _table(spark, "assists", {"player_id": 1, "goal_id": "1_1"}, {"player_id": 1, "goal_id": "1_2"}, {"player_id": 3, "goal_id": None})
    found = check_constraints(tables)
    broken = {(r.table_name, r.rule): r.violations for r in found.where("violations > 0").collect()}
    assert found.count() == 36 and broken == {
        ("teams", "primary_key"): 2, ("teams", "not_null:team_name"): 2,
        ("players", "not_null:first_name"): 1, ("players", "not_null:last_name"): 1, ("players", "foreign_key:current_team_abbrev"): 1,
        ("assists", "not_null:goal_id"): 1, ("assists", "foreign_key:player_id"): 1, ("assists", "foreign_key:goal_id"): 2,
    }


def test_reports_read_stored_tables_and_notice_new_files(spark):
    landing = golden.write_landing(spark)
    first = stored_tables(Landing(spark, landing), AS_OF)
    assert stored_tables(Landing(spark, landing), AS_OF).warehouse is first.warehouse
    plan = runs.player_summary(spark, landing, AS_OF)._jdf.queryExecution().optimizedPlan().toString()
    assert "playerByGameStats" not in plan and "scoring" not in plan
    more = [dict(golden.TEAMS[0], name="Alphas United", seq=3)]
    spark.createDataFrame(more, feed_schema("team")).write.mode("append").parquet(f"{landing}/team_docs.parquet")
    assert {r.team_name for r in stored_tables(Landing(spark, landing), AS_OF).teams.collect()} == {"Alphas United", "Betas"}


def test_lookup_by_id_pushes_the_id_to_the_scan(spark):
    landing = golden.write_landing(spark)
    assert _rows(runs.player_by_id(spark, landing, "0001")) == [(1, "Ann", "Ames")]
    for text in ("77", "", "abc", "1\n", "٣", "1" * 30):
        assert runs.player_by_id(spark, landing, text).count() == 0
    assert "EqualTo(player_id,3)" in runs.player_by_id(spark, landing, "3")._jdf.queryExecution().executedPlan().toString()


def test_repair_reloads_what_has_landed_since(spark):
    since = dt.datetime(2025, 10, 11, tzinfo=dt.timezone.utc)
    story = {"scoring": [{"periodDescriptor": {"number": 1}, "goals": [golden.goal(10, 3)]}]}
    late = [{"game_id": g, "summary": story, "seq": 90 + g, "landed_at": since} for g in (102, 103)]
    landing = golden.write_landing(spark, {"story": golden.STORIES + late})
    wh = new_warehouse(spark, "repair")
    jobs.backfill_games(wh, Landing(spark, landing, before=since), since.date())
    first = wh.last_batch_id()
    for _ in range(2):
        assert [r.game_id for r in jobs.repair_late_games(wh, Landing(spark, landing), since).collect()] == [102]
        assert {r.goal_id for r in wh.table("goals").collect()} == {"101_10", "101_20", "101_30", "102_10"}
        assert wh.table("goals", upto=first).count() == 5 and wh.mark() == dt.date(2025, 10, 9)


def test_goalies_are_filled_in_without_touching_other_tables(spark):
    plays = [dict(p, plays=p["plays"] + [golden.play(10, "goal", goalieInNetId=8)]) for p in golden.PLAYS]
    landing = Landing(spark, golden.write_landing(spark, {"play": plays}))
    wh, _ = load_season(landing, "goalies", AS_OF)
    before = {t: _rows(wh.table(t)) for t in ("games", "assists", "skater_game_stats")}
    goalies = {r.goal_id: r.goalie_id for r in jobs.fill_goalies(wh, landing).collect()}
    assert goalies == {"101_10": 8, "101_20": None, "101_30": None, "102_10": 8, "102_11": None}
    assert {t: _rows(wh.table(t)) for t in before} == before


def test_quantiles_and_distinct_counts_are_near_the_exact_ones(spark):
    lines = [{"game_id": g, "player_id": p, "team_abbrev": "AAA" if p < 300 else "BBB", "toi": 10 * g + p} for g in range(5) for p in range(400)]
    stats = _table(spark, "skater_game_stats", *lines, {"game_id": 1, "player_id": 999, "team_abbrev": None, "toi": 5})
    players = _table(spark, "players", *[{"player_id": p, "position_code": "C" if p % 2 else "D"} for p in range(399)], {"player_id": 399})
    found = {r.position_code: r for r in toi_quantiles(stats, players).collect()}
    assert set(found) == {"C", "D"}
    for position, row in found.items():
        own = sorted(x["toi"] for x in lines if x["player_id"] < 399 and "DC"[x["player_id"] % 2] == position)
        assert (row.rows, row.p50, row.p90) == (len(own), own[(len(own) + 1) // 2 - 1], own[-(-len(own) * 9 // 10) - 1])
    counted = {r.team_abbrev: (r.rows, r.players) for r in approx_players_per_team(stats).collect()}
    assert {team: rows for team, (rows, _) in counted.items()} == {"AAA": 1500, "BBB": 500, None: 1}
    assert abs(counted["AAA"][1] - 300) <= 9 and abs(counted["BBB"][1] - 100) <= 3 and counted[None][1] == 1


def test_rejected_documents_are_kept_in_quarantine(spark, tmp_path):
    at = dt.datetime(2025, 10, 1)
    for feed, table in FEED_TABLES.items():
        rows = [{"landed_at": at, "seq": 7}] if feed == "team" else []
        schema = feed_schema(feed)
        spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema).write.parquet(f"{tmp_path}/{table}.parquet")
    assert [(r.feed, r.seq) for r in runs.validate_feeds(spark, str(tmp_path)).collect()] == [("team", 7)]
    wh = new_warehouse(spark, "rejects")
    jobs.load_teams(wh, Landing(spark, str(tmp_path)))
    assert wh.table("teams").count() == 0
    assert [r.seq for r in wh.quarantine("team_docs", "seq bigint").collect()] == [7]
