"""Schemas, keys and declared constraints of the loaded tables.

The eight tables are the normalised form of the game feeds: two dimensions
(teams, players), the games fact, three per-game fact tables and the progress
mark. Every schema is declared, never inferred, so that a file written by one
run reads back with identical types in the next.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Spark DDL of every stored table, in the column order of the table.
TABLE_DDL: dict[str, str] = {
    "teams": (
        "team_abbrev string, team_name string, conference string, division string, logo_url string"
    ),
    "players": (
        "player_id bigint, position_code string, first_name string, last_name string, "
        "shoots_catches string, current_team_abbrev string, birthdate date, height_inches int, "
        "weight_lbs int, sweater_number int, birth_country string, headshot_url string"
    ),
    "games": (
        "game_id bigint, game_date date, home_team_abbrev string, away_team_abbrev string, "
        "home_score int, away_score int, ot boolean, shootout boolean"
    ),
    "goals": (
        "goal_id string, game_id bigint, player_id bigint, period int, time_in_period string, "
        "goal_type string, goalie_id bigint, video_link string"
    ),
    "assists": "player_id bigint, goal_id string, assist_type string",
    "skater_game_stats": (
        "player_id bigint, game_id bigint, toi int, faceoff_wins int, faceoff_losses int, hits int, "
        "blocks int, penalty_minutes int, shots int, plus_minus int, team_abbrev string"
    ),
    "goalie_game_stats": (
        "player_id bigint, game_id bigint, started boolean, saves int, goals_allowed int, "
        "shots_against int, team_abbrev string"
    ),
    "last_update": "update_type string, last_date date",
}

# Primary key of every table.
PRIMARY_KEYS: dict[str, list[str]] = {
    "teams": ["team_abbrev"],
    "players": ["player_id"],
    "games": ["game_id"],
    "goals": ["goal_id"],
    "assists": ["player_id", "goal_id"],
    "skater_game_stats": ["player_id", "game_id"],
    "goalie_game_stats": ["player_id", "game_id"],
    "last_update": ["update_type"],
}

# Declared NOT NULL columns, as (table, column), in declaration order.
NOT_NULL: list[tuple[str, str]] = [
    ("teams", "team_name"),
    ("players", "first_name"),
    ("players", "last_name"),
    ("games", "game_date"),
    ("games", "home_team_abbrev"),
    ("games", "away_team_abbrev"),
    ("goals", "game_id"),
    ("goals", "player_id"),
    ("assists", "player_id"),
    ("assists", "goal_id"),
    ("skater_game_stats", "player_id"),
    ("skater_game_stats", "game_id"),
    ("goalie_game_stats", "player_id"),
    ("goalie_game_stats", "game_id"),
]

# Declared foreign keys: (child table, child column, parent table, parent key).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("players", "current_team_abbrev", "teams", "team_abbrev"),
    ("games", "home_team_abbrev", "teams", "team_abbrev"),
    ("games", "away_team_abbrev", "teams", "team_abbrev"),
    ("goals", "game_id", "games", "game_id"),
    ("goals", "player_id", "players", "player_id"),
    ("goals", "goalie_id", "players", "player_id"),
    ("assists", "player_id", "players", "player_id"),
    ("assists", "goal_id", "goals", "goal_id"),
    ("skater_game_stats", "player_id", "players", "player_id"),
    ("skater_game_stats", "game_id", "games", "game_id"),
    ("skater_game_stats", "team_abbrev", "teams", "team_abbrev"),
    ("goalie_game_stats", "player_id", "players", "player_id"),
    ("goalie_game_stats", "game_id", "games", "game_id"),
    ("goalie_game_stats", "team_abbrev", "teams", "team_abbrev"),
]

# Nested element types shared by several feeds.
_NAME = "struct<default:string>"
_ENTRY = (
    f"struct<id:bigint,positionCode:string,firstName:{_NAME},lastName:{_NAME},shootsCatches:string,"
    "birthDate:string,heightInInches:int,weightInPounds:int,sweaterNumber:int,birthCountry:string,"
    "headshot:string>"
)
_SKATER = (
    f"struct<playerId:bigint,sweaterNumber:int,name:{_NAME},position:string,toi:string,sog:int,"
    "plusMinus:int>"
)
_GOALIE = (
    f"struct<playerId:bigint,sweaterNumber:int,name:{_NAME},toi:string,starter:boolean,saves:int,"
    "goalsAgainst:int,shotsAgainst:int>"
)
_SIDE = f"struct<forwards:array<{_SKATER}>,defense:array<{_SKATER}>,goalies:array<{_GOALIE}>>"
_PERIOD = "struct<number:int,periodType:string>"
_DETAILS = (
    "struct<winningPlayerId:bigint,losingPlayerId:bigint,hittingPlayerId:bigint,"
    "hitteePlayerId:bigint,blockingPlayerId:bigint,shootingPlayerId:bigint,scoringPlayerId:bigint,"
    "goalieInNetId:bigint,committedByPlayerId:bigint,drawnByPlayerId:bigint,playerId:bigint,"
    "duration:int,descKey:string,zoneCode:string,shotType:string,reason:string,homeSOG:int,"
    "awaySOG:int,xCoord:int,yCoord:int>"
)
_PLAY = (
    f"struct<eventId:bigint,periodDescriptor:{_PERIOD},timeInPeriod:string,timeRemaining:string,"
    "situationCode:string,homeTeamDefendingSide:string,sortOrder:int,typeCode:int,"
    f"typeDescKey:string,details:{_DETAILS}>"
)
_GOAL = (
    f"struct<eventId:bigint,playerId:bigint,name:{_NAME},teamAbbrev:{_NAME},timeInPeriod:string,"
    "strength:string,goalModifier:string,highlightClipSharingUrl:string,"
    f"assists:array<struct<playerId:bigint,name:{_NAME}>>>"
)
_LANDING = "seq bigint, landed_at timestamp"

# Declared schemas of the landed feed documents, one row per landed document.
FEED_DDL: dict[str, str] = {
    "team": (
        "abbr string, name string, conference struct<name:string>, division struct<name:string>, "
        f"logo string, {_LANDING}"
    ),
    "roster": (
        f"team_abbrev string, season string, forwards array<{_ENTRY}>, defensemen array<{_ENTRY}>, "
        f"goalies array<{_ENTRY}>, {_LANDING}"
    ),
    "profile": (
        f"player_id bigint, position string, firstName {_NAME}, lastName {_NAME}, "
        "shootsCatches string, currentTeamAbbrev string, birthDate string, heightInInches int, "
        "weightInPounds int, sweaterNumber int, birthCountry string, headshot string, "
        f"isActive boolean, {_LANDING}"
    ),
    "boxscore": (
        "id bigint, season int, gameType int, gameDate string, gameState string, "
        "homeTeam struct<abbrev:string>, awayTeam struct<abbrev:string>, "
        "gameOutcome struct<lastPeriodType:string>, "
        f"playerByGameStats struct<awayTeam:{_SIDE},homeTeam:{_SIDE}>, {_LANDING}"
    ),
    "play": f"game_id bigint, plays array<{_PLAY}>, {_LANDING}",
    "story": (
        f"game_id bigint, summary struct<scoring:array<struct<periodDescriptor:{_PERIOD},"
        f"goals:array<{_GOAL}>>>>, {_LANDING}"
    ),
    "schedule": (
        "schedule_date string, games array<struct<id:bigint,gameType:int,gameState:string,"
        "startTimeUTC:string,homeTeam:struct<abbrev:string>,awayTeam:struct<abbrev:string>>>, "
        f"{_LANDING}"
    ),
}

# Landed table of every feed and the column that keys its documents.
FEED_TABLES: dict[str, str] = {
    "team": "team_docs",
    "roster": "roster_docs",
    "profile": "profile_docs",
    "boxscore": "boxscore_docs",
    "play": "play_docs",
    "story": "story_docs",
    "schedule": "schedule_docs",
}
FEED_KEYS: dict[str, str] = {
    "team": "abbr",
    "roster": "team_abbrev",
    "profile": "player_id",
    "boxscore": "id",
    "play": "game_id",
    "story": "game_id",
    "schedule": "schedule_date",
}

MANIFEST_DDL = "season string, game_id bigint"


def table_schema(name: str) -> StructType:
    """The StructType of a stored table."""
    return StructType.fromDDL(TABLE_DDL[name])


def feed_schema(feed: str) -> StructType:
    """The StructType of a landed feed document."""
    return StructType.fromDDL(FEED_DDL[feed])


def columns(name: str) -> list[str]:
    """Column names of a stored table, in table order."""
    return table_schema(name).fieldNames()
