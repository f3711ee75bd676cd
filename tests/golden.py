"""A hand-checkable landing folder: two teams, two played games and one future
game. All names and values are made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import SparkSession

from puckflow.schemas import FEED_TABLES, MANIFEST_DDL, feed_schema

T0 = dt.datetime(2025, 10, 7, 6, 0, tzinfo=dt.timezone.utc)


def _at(hours: int) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def name(text):
    return {"default": text}


def entry(pid, pos, first, last, height=None, weight=None):
    return {
        "id": pid,
        "positionCode": pos,
        "firstName": name(first),
        "lastName": name(last),
        "heightInInches": height,
        "weightInPounds": weight,
    }


def skater(pid, toi=None, sog=None, pm=None):
    return {"playerId": pid, "toi": toi, "sog": sog, "plusMinus": pm}


def goalie(pid, starter=None, saves=None, ga=None, sa=None):
    return {"playerId": pid, "starter": starter, "saves": saves, "goalsAgainst": ga, "shotsAgainst": sa}


def play(event, kind, **details):
    return {"eventId": event, "typeDescKey": kind, "details": details or None}


def goal(event, scorer, clock=None, strength=None, assists=()):
    return {
        "eventId": event,
        "playerId": scorer,
        "timeInPeriod": clock,
        "strength": strength,
        "assists": [{"playerId": a} for a in assists],
    }


TEAMS = [
    {"abbr": "AAA", "name": "Alphas", "conference": {"name": "East"}, "division": {"name": "North"},
     "logo": "a.svg", "seq": 1, "landed_at": _at(0)},
    {"abbr": "BBB", "name": "Betas", "conference": {"name": "West"}, "division": {"name": "South"},
     "logo": "b.svg", "seq": 2, "landed_at": _at(0)},
]

ROSTERS = [
    {"team_abbrev": "AAA", "season": "20252026", "seq": 10, "landed_at": _at(0),
     "forwards": [entry(1, "C", "Ann", "Ames", 72, 190), entry(5, "L", "Eve", "Eng")],
     "defensemen": [entry(2, "D", "Bo", "Berg", 74, 205)],
     "goalies": [entry(9, "G", "Gil", "Gray")]},
    {"team_abbrev": "BBB", "season": "20252026", "seq": 11, "landed_at": _at(0),
     "forwards": [entry(3, "R", "Cy", "Cole", 70, 180)], "defensemen": None,
     "goalies": [entry(8, "G", "Hal", "Hart")]},
]

PROFILES = [
    {"player_id": 4, "position": "D", "firstName": name("Di"), "lastName": name("Dunn"),
     "heightInInches": 71, "weightInPounds": 185, "seq": 20, "landed_at": _at(1)},
]

BOXSCORES = [
    {"id": 101, "season": 20252026, "gameType": 2, "gameDate": "2025-10-07", "gameState": "FINAL",
     "homeTeam": {"abbrev": "AAA"}, "awayTeam": {"abbrev": "BBB"}, "gameOutcome": {"lastPeriodType": "REG"},
     "playerByGameStats": {
         "homeTeam": {"forwards": [skater(1, "18:30", 5, 2)], "defense": [skater(2, "21:00", 1, 1)],
                      "goalies": [goalie(9, True, 2, 0, 2)]},
         "awayTeam": {"forwards": [skater(3, "900", 2, -2)], "defense": [skater(4)],
                      "goalies": [goalie(8, True, 3, 3, 6)]}},
     "seq": 30, "landed_at": _at(20)},
    {"id": 102, "season": 20252026, "gameType": 2, "gameDate": "2025-10-08", "gameState": "FINAL",
     "homeTeam": {"abbrev": "BBB"}, "awayTeam": {"abbrev": "AAA"}, "gameOutcome": {"lastPeriodType": "SHO"},
     "playerByGameStats": {
         "homeTeam": {"forwards": [skater(3, "65:00", 3, 1)], "defense": [skater(4, "10:00")],
                      "goalies": [goalie(8)]},
         "awayTeam": {"forwards": [skater(1, "19:00", 2, -1)]}},
     "seq": 31, "landed_at": _at(44)},
    {"id": 103, "season": 20252026, "gameType": 2, "gameDate": "2025-10-10", "gameState": "FUT",
     "homeTeam": {"abbrev": "AAA"}, "awayTeam": {"abbrev": "BBB"}, "seq": 32, "landed_at": _at(44)},
]

PLAYS = [
    {"game_id": 101, "seq": 40, "landed_at": _at(20), "plays": [
        play(1, "faceoff", winningPlayerId=1, losingPlayerId=3),
        play(2, "faceoff", winningPlayerId=3, losingPlayerId=1),
        play(3, "faceoff", winningPlayerId=1, losingPlayerId=99),
        play(4, "hit", hittingPlayerId=2),
        play(5, "blocked-shot", blockingPlayerId=4),
        play(6, "penalty", committedByPlayerId=3, duration=2),
        play(7, "penalty", committedByPlayerId=8, duration=2),
        play(8, "penalty", duration=2),
        play(9, "penalty", committedByPlayerId=2),
        play(10, "stoppage"),
    ]},
    {"game_id": 102, "seq": 41, "landed_at": _at(44), "plays": [
        play(1, "faceoff", winningPlayerId=3, losingPlayerId=1),
        play(2, "hit", hittingPlayerId=1),
        play(3, "penalty", committedByPlayerId=4, duration=5),
    ]},
]

STORIES = [
    {"game_id": 101, "seq": 50, "landed_at": _at(20), "summary": {"scoring": [
        {"periodDescriptor": {"number": 1}, "goals": [goal(10, 1, "05:00", "PowerPlay", [2])]},
        {"periodDescriptor": {"number": 2}, "goals": [
            goal(20, 1, "12:34", "Even Strength", [2, 9]), goal(30, 1)]},
    ]}},
    {"game_id": 102, "seq": 51, "landed_at": _at(44), "summary": {"scoring": [
        {"periodDescriptor": {"number": 1}, "goals": [
            goal(10, 3, "01:00", "Short Handed", [4]), goal(11, 1, "02:00", "powerplay", [])]},
        {"periodDescriptor": {"number": 2}, "goals": []},
    ]}},
]

SCHEDULES = [
    {"schedule_date": "2025-10-07", "games": [{"id": 101}], "seq": 60, "landed_at": _at(0)},
    {"schedule_date": "2025-10-08", "games": [{"id": 102}], "seq": 61, "landed_at": _at(0)},
    {"schedule_date": "2025-10-09", "games": [], "seq": 62, "landed_at": _at(0)},
    {"schedule_date": "2025-10-10", "games": [{"id": 103}], "seq": 63, "landed_at": _at(0)},
]

MANIFEST = [("20252026", g) for g in [101, 102, 103, 101, 102, 103]]

FEEDS = {
    "team": TEAMS,
    "roster": ROSTERS,
    "profile": PROFILES,
    "boxscore": BOXSCORES,
    "play": PLAYS,
    "story": STORIES,
    "schedule": SCHEDULES,
}


def write_landing(spark: SparkSession, feeds: dict | None = None, manifest=None) -> str:
    """Write the feeds (golden ones by default, entries may be replaced) as a
    landing folder and return its path."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    docs = dict(FEEDS)
    docs.update(feeds or {})
    for feed, rows in docs.items():
        spark.createDataFrame(rows, feed_schema(feed)).coalesce(1).write.parquet(
            f"{root}/{FEED_TABLES[feed]}.parquet"
        )
    spark.createDataFrame(manifest or MANIFEST, MANIFEST_DDL).coalesce(1).write.parquet(
        f"{root}/manifest_entries.parquet"
    )
    return root
