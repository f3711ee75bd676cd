"""The golden landing folder loaded end to end, checked row by row."""

from __future__ import annotations

import datetime as dt

import pytest

from puckflow import runs
from puckflow.plans.state import stored_tables
from puckflow.sources.landed import Landing
from tests.golden import write_landing

AS_OF = dt.date(2025, 10, 10)


@pytest.fixture(scope="module")
def landing(spark):
    return write_landing(spark)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_games_flags(spark, landing):
    games = {r.game_id: r for r in runs.backfill_games(spark, landing, AS_OF).collect()}
    assert set(games) == {101, 102}
    assert (games[101].ot, games[101].shootout) == (False, False)
    assert (games[102].ot, games[102].shootout) == (True, True)
    assert games[101].home_score is None and games[101].game_date == dt.date(2025, 10, 7)


def test_skater_game_stats(spark, landing):
    st = stored_tables(Landing(spark, landing), AS_OF)
    assert rows(st.skater_game_stats) == sorted(
        [
            (1, 101, 1110, 2, 1, 0, 0, 0, 5, 2, "AAA"),
            (2, 101, 1260, 0, 0, 1, 0, 0, 1, 1, "AAA"),
            (3, 101, 900, 1, 1, 0, 0, 2, 2, -2, "BBB"),
            (4, 101, 0, 0, 0, 0, 1, 0, 0, 0, "BBB"),
            (1, 102, 1140, 0, 1, 1, 0, 0, 2, -1, "AAA"),
            (3, 102, 3900, 1, 0, 0, 0, 0, 3, 1, "BBB"),
            (4, 102, 600, 0, 0, 0, 0, 5, 0, 0, "BBB"),
        ]
    )
    assert rows(st.goalie_game_stats) == sorted(
        [
            (8, 101, True, 3, 3, 6, "BBB"),
            (9, 101, True, 2, 0, 2, "AAA"),
            (8, 102, False, 0, 0, 0, "BBB"),
        ]
    )
    assert rows(st.goals) == sorted(
        [
            ("101_10", 101, 1, 1, "05:00", "powerplay", None, None),
            ("101_20", 101, 1, 2, "12:34", "even strength", None, None),
            ("101_30", 101, 1, 2, None, "", None, None),
            ("102_10", 102, 3, 1, "01:00", "short handed", None, None),
            ("102_11", 102, 1, 1, "02:00", "powerplay", None, None),
        ]
    )
    assert rows(st.assists.select("player_id", "goal_id", "assist_type")) == sorted(
        [(2, "101_10", "primary"), (2, "101_20", "primary"), (9, "101_20", "secondary"), (4, "102_10", "primary")]
    )


def test_player_summary_rows_and_order(spark, landing):
    got = [tuple(r) for r in runs.player_summary(spark, landing, AS_OF).collect()]
    assert got == [
        ("Ann", "Ames", "Alphas", "C", 190, 72, 2, 4, 0, 2, 0, 0, 0, 0, 2, 2, 1, 7, 1, 0),
        ("Cy", "Cole", "Betas", "R", 180, 70, 2, 1, 0, 0, 1, 0, 0, 2, 2, 1, 0, 5, 0, 0),
        ("Bo", "Berg", "Alphas", "D", 205, 74, 1, 0, 2, 0, 0, 1, 0, 0, 0, 0, 0, 1, 1, 0),
        ("Di", "Dunn", None, "D", 185, 71, 2, 0, 1, 0, 0, 0, 1, 5, 0, 0, 0, 0, 0, 1),
        ("Eve", "Eng", "Alphas", "L", None, None, 0, 0, 0, 0, 0, 0, 0, None, None, None, 0, None, None, None),
    ]


def test_export_reads_back_equal(spark, landing):
    direct = rows(runs.player_summary(spark, landing))
    assert rows(runs.export_summary_csv(spark, landing)) == direct
