"""Load semantics, upserts, ranking, export and expressions on small built rows."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from puckflow import runs
from puckflow.functions import iso_date, toi_form, toi_seconds
from puckflow.operators.latest import latest_per_key
from puckflow.operators.merge import upsert_replace, upsert_update
from puckflow.operators.summary import player_lookup, rank_rows
from puckflow.plans import jobs
from puckflow.plans.incremental import pending_dates
from puckflow.plans.store import Warehouse
from puckflow.sources.landed import Landing
from puckflow.sources.sinks import export_csv, read_csv
from tests import golden


def _wh(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wh")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _tables(wh):
    return {t: _rows(wh.table(t)) for t in ["games", "goals", "assists", "skater_game_stats", "goalie_game_stats", "players"]}


@pytest.fixture(scope="module")
def landing(spark):
    return golden.write_landing(spark)


def test_toi_and_dates(spark):
    cases = ["18:30", "900", "65:00", "1:05", None, "abc", "12:3", "123:45", "", "99999999:00", "99999999999999999999:10", "18:30\n", "900\n"]
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    got = [tuple(r) for r in df.select(toi_seconds("t"), toi_form("t")).collect()]
    assert got == [
        (1110, "mm:ss"), (900, "seconds"), (3900, "mm:ss"), (65, "mm:ss"), (0, "null"),
        (0, "other"), (0, "other"), (7425, "mm:ss"), (0, "other"),
        (0, "mm:ss"), (0, "mm:ss"), (0, "other"), (0, "other"),
    ]
    dates = spark.createDataFrame([("2001-02-03",), ("2001-02-30",), ("2001-2-3",), (None,)], "d string")
    assert [r[0] for r in dates.select(iso_date("d")).collect()] == [dt.date(2001, 2, 3), None, None, None]


def test_latest_per_key_with_hot_key_and_copies(spark):
    rnd = random.Random(7)
    rows = [(1, s, f"v{s}") for s in range(500)] + [(1, 499, "v499")] * 3
    rows += [(k, rnd.randrange(50), f"k{k}") for k in range(2, 40) for _ in range(3)]
    df = spark.createDataFrame(rows, "k bigint, seq bigint, v string").repartition(7)
    got = {r.k: (r.seq, r.v) for r in latest_per_key(df, "k").collect()}
    want = {}
    for k, s, v in rows:
        if k not in want or s > want[k][0]:
            want[k] = (s, v)
    assert {k: s for k, (s, _) in got.items()} == {k: s for k, (s, _) in want.items()}
    assert got[1] == (499, "v499")


def test_upsert_update_keeps_and_replace_clears(spark):
    target = spark.createDataFrame([(1, 3, 2, "x"), (2, 1, 1, "y")], "k bigint, a int, b int, c string")
    source = spark.createDataFrame([(1, None, 9), (5, 4, 4)], "k bigint, a int, b int")
    upd = _rows(upsert_update(target, source, ["k"], ["a", "b"]))
    assert upd == sorted([(1, None, 9, "x"), (2, 1, 1, "y"), (5, 4, 4, None)], key=repr)
    rep = _rows(upsert_replace(target, source, ["k"]))
    assert rep == sorted([(1, None, 9, None), (2, 1, 1, "y"), (5, 4, 4, None)], key=repr)


def test_player_lookup_ignores_malformed(spark):
    players = spark.createDataFrame([(1, "Ann", "Ames"), (2, "Bo", "Berg")], "player_id bigint, first_name string, last_name string")
    lookups = spark.createDataFrame([("1",), ("77",), ("abc",), ("",), ("1.0",), ("1\n",), ("99999999999999999999",)], "lookup string")
    assert _rows(player_lookup(players, lookups)) == [("1", "Ann", "Ames")]


def test_rank_rows_matches_sorting(spark):
    rnd = random.Random(3)
    data = [(i, rnd.randrange(5), rnd.choice(["Ö", "Z", "a", "B"])) for i in range(300)]
    df = spark.createDataFrame(data, "id bigint, g bigint, name string").repartition(5)
    ranked = rank_rows(spark, df, [F.desc("g"), F.asc("name"), F.asc("id")])
    assert dict(ranked.dtypes)["rank"] == "bigint"
    got = {r.id: r["rank"] for r in ranked.collect()}
    order = sorted(data, key=lambda r: (-r[1], r[2].encode("utf-8"), r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(order)}


def test_csv_round_trip_keeps_text(spark):
    # Made-up names that need quoting, escaping and untrimmed text.
    rows = [("a,b", 'say "hi"', 1), ("line\nbreak", " padded ", None), ("", None, 3)]
    df = spark.createDataFrame(rows, "x string, y string, n bigint")
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"
    export_csv(df, path, [F.asc("n")])
    back = _rows(read_csv(spark, path, "x string, y string, n bigint"))
    assert back == sorted(rows, key=repr)


def test_backfill_is_repeatable_and_sets_mark(spark, landing):
    wh = _wh(spark)
    l = Landing(spark, landing)
    jobs.load_teams(wh, l)
    jobs.load_rosters(wh, l)
    jobs.backfill_games(wh, l, dt.date(2025, 10, 10))
    first = _tables(wh)
    assert wh.mark() == dt.date(2025, 10, 8)
    jobs.backfill_games(wh, l, dt.date(2025, 10, 10))
    assert _tables(wh) == first
    jobs.backfill_games(wh, l, dt.date(2025, 10, 1))
    assert wh.mark() == dt.date(2025, 10, 8)


def test_backfill_then_refresh_equals_one_load(spark, landing):
    l = Landing(spark, landing)
    split = _wh(spark)
    jobs.load_rosters(split, l)
    jobs.backfill_games(split, l, dt.date(2025, 10, 9))
    assert [r.game_id for r in split.table("games").collect()] == [101]
    assert split.mark() == dt.date(2025, 10, 7)
    jobs.refresh_games(split, l, dt.date(2025, 10, 10), dt.date(2025, 10, 1))
    assert split.mark() == dt.date(2025, 10, 9)
    whole = _wh(spark)
    jobs.load_rosters(whole, l)
    jobs.backfill_games(whole, l, dt.date(2025, 10, 10))
    assert _tables(split) == _tables(whole)


def test_reload_replaces_a_games_rows(spark):
    later_story = dict(golden.STORIES[1], seq=99, summary={"scoring": [{"periodDescriptor": {"number": 1}, "goals": []}]})
    landing = golden.write_landing(spark, {"story": golden.STORIES + [later_story]})
    wh = _wh(spark)
    jobs.backfill_games(wh, Landing(spark, landing), dt.date(2025, 10, 10))
    goals = {r.goal_id for r in wh.table("goals").collect()}
    assert goals == {"101_10", "101_20", "101_30"}
    assert {r.goal_id for r in wh.table("assists").collect()} == {"101_10", "101_20"}


def test_failed_batch_stays_invisible(spark, landing, monkeypatch):
    l = Landing(spark, landing)
    wh = _wh(spark)
    jobs.backfill_games(wh, l, dt.date(2025, 10, 9))
    before = _tables(wh), wh.mark()
    original = Warehouse.write_part

    def failing(self, table, batch_id, df, attempt):
        if table == "games":
            raise RuntimeError("simulated failure before the games write")
        return original(self, table, batch_id, df, attempt)

    monkeypatch.setattr(Warehouse, "write_part", failing)
    with pytest.raises(RuntimeError):
        jobs.backfill_games(wh, l, dt.date(2025, 10, 10))
    monkeypatch.setattr(Warehouse, "write_part", original)
    assert (_tables(wh), wh.mark()) == before
    jobs.backfill_games(wh, l, dt.date(2025, 10, 10))
    assert {r.game_id for r in wh.table("games").collect()} == {101, 102}


def test_later_roster_entry_wins(spark):
    moved = dict(golden.ROSTERS[0], seq=12, forwards=[golden.entry(3, "C", "Cy", "Cole")], defensemen=None, goalies=None)
    landing = golden.write_landing(spark, {"roster": golden.ROSTERS + [moved]})
    players = {r.player_id: r for r in runs.load_rosters(spark, landing).collect()}
    assert players[3].current_team_abbrev == "AAA" and players[3].position_code == "C"
    assert players[3].height_inches is None


def test_pending_dates_empty_when_mark_is_recent(spark):
    assert pending_dates(spark, dt.date(2026, 1, 9), dt.date(2026, 1, 10)).count() == 0
    assert pending_dates(spark, dt.date(2026, 1, 12), dt.date(2026, 1, 10)).count() == 0
    got = [r[0] for r in pending_dates(spark, dt.date(2026, 1, 6), dt.date(2026, 1, 10)).collect()]
    assert got == [dt.date(2026, 1, 7), dt.date(2026, 1, 8), dt.date(2026, 1, 9)]


def test_summary_plan_has_no_python_and_no_cartesian(spark, landing):
    plan = runs.player_summary(spark, landing)._jdf.queryExecution().executedPlan().toString()
    for bad in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert bad not in plan


def test_documents_meet_winners_by_key_and_order(spark):
    """Wanted keys restrict the winners; documents are never joined on the key alone."""
    docs = spark.createDataFrame([(1, 5, "a"), (1, 6, "b"), (1, 6, "b"), (2, 7, "c")], "k int, seq int, payload string")
    only = spark.createDataFrame([(1,)], "k int")
    picked = latest_per_key(docs, "k", only=only)
    assert [tuple(r) for r in picked.collect()] == [(1, 6, "b")]
    plan = picked._jdf.queryExecution().optimizedPlan().toString()
    first_join = next(line for line in plan.splitlines() if "Join" in line)
    assert "seq" in first_join
