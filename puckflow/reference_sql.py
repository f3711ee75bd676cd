"""DuckDB SQL stating what the jobs in `puckflow.runs` return.

Each constant is a self-contained query over the landed tables, registered
as views under their own names (team_docs, roster_docs, profile_docs,
boxscore_docs, play_docs, story_docs, schedule_docs, manifest_entries). They
are written independently of the Spark code, in plain SQL with window
functions, and the tests compare every job with its statement. A few jobs
have no entry: approximate results, and jobs whose result depends on a
sequence of writes rather than on the tables alone.
"""

from __future__ import annotations

from puckflow.operators.flatten import PLAYER_COLUMNS

# Latest document per key; a re-delivered copy shares the winner's seq.
_LATEST = """
box_latest AS (
  SELECT * FROM boxscore_docs QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
),
play_latest AS (
  SELECT * FROM play_docs QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY seq DESC) = 1
),
story_latest AS (
  SELECT * FROM story_docs QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY seq DESC) = 1
)"""

_VALID_BOX = """
  b.gameDate IS NOT NULL AND b.homeTeam.abbrev IS NOT NULL AND b.awayTeam.abbrev IS NOT NULL
  AND b.gameOutcome IS NOT NULL AND b.playerByGameStats IS NOT NULL
  AND b.playerByGameStats.homeTeam IS NOT NULL AND b.playerByGameStats.awayTeam IS NOT NULL
  AND len(list_filter(coalesce(b.playerByGameStats.homeTeam.forwards, []), lambda x: x.playerId IS NULL)) = 0
  AND len(list_filter(coalesce(b.playerByGameStats.homeTeam.defense, []), lambda x: x.playerId IS NULL)) = 0
  AND len(list_filter(coalesce(b.playerByGameStats.homeTeam.goalies, []), lambda x: x.playerId IS NULL)) = 0
  AND len(list_filter(coalesce(b.playerByGameStats.awayTeam.forwards, []), lambda x: x.playerId IS NULL)) = 0
  AND len(list_filter(coalesce(b.playerByGameStats.awayTeam.defense, []), lambda x: x.playerId IS NULL)) = 0
  AND len(list_filter(coalesce(b.playerByGameStats.awayTeam.goalies, []), lambda x: x.playerId IS NULL)) = 0"""


def _iso(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({expr} AS DATE) END"


def _toi(expr: str) -> str:
    return (
        f"CAST(CASE WHEN regexp_full_match({expr}, '[0-9]+:[0-9]{{2}}') "
        f"THEN TRY_CAST(split_part({expr}, ':', 1) AS BIGINT) * 60 + TRY_CAST(split_part({expr}, ':', 2) AS BIGINT) "
        f"WHEN regexp_full_match({expr}, '[0-9]+') THEN TRY_CAST({expr} AS BIGINT) ELSE 0 END AS INTEGER)"
    )


# Game tables built from the latest documents of the games in `load_box`.
def _game_tables(load_box: str) -> str:
    return f"""
sides AS (
  SELECT id AS game_id, homeTeam.abbrev AS team_abbrev, playerByGameStats.homeTeam AS side FROM {load_box}
  WHERE playerByGameStats IS NOT NULL
  UNION ALL
  SELECT id, awayTeam.abbrev, playerByGameStats.awayTeam FROM {load_box} WHERE playerByGameStats IS NOT NULL
),
skater_lines AS (
  SELECT game_id, team_abbrev, unnest(coalesce(side.forwards, []) || coalesce(side.defense, [])) AS s FROM sides
),
skaters AS (
  SELECT s.playerId AS player_id, game_id, {_toi('s.toi')} AS toi, coalesce(s.sog, 0) AS shots,
         coalesce(s.plusMinus, 0) AS plus_minus, team_abbrev
  FROM skater_lines
),
goalie_lines AS (SELECT game_id, team_abbrev, unnest(coalesce(side.goalies, [])) AS g FROM sides),
goalie_game_stats AS (
  SELECT g.playerId AS player_id, game_id, coalesce(g.starter, false) AS started,
         coalesce(g.saves, 0) AS saves, coalesce(g.goalsAgainst, 0) AS goals_allowed,
         coalesce(g.shotsAgainst, 0) AS shots_against, team_abbrev
  FROM goalie_lines
),
play_rows AS (
  SELECT game_id, unnest(coalesce(plays, [])) AS p FROM play_latest WHERE game_id IN (SELECT id FROM {load_box})
),
credits AS (
  SELECT game_id, p.eventId AS event_id, p.details.winningPlayerId AS player_id, 'faceoff_wins' AS stat, 1 AS amount
  FROM play_rows WHERE p.typeDescKey = 'faceoff' AND p.details.winningPlayerId IS NOT NULL
  UNION ALL SELECT game_id, p.eventId, p.details.losingPlayerId, 'faceoff_losses', 1
  FROM play_rows WHERE p.typeDescKey = 'faceoff' AND p.details.losingPlayerId IS NOT NULL
  UNION ALL SELECT game_id, p.eventId, p.details.hittingPlayerId, 'hits', 1
  FROM play_rows WHERE p.typeDescKey = 'hit' AND p.details.hittingPlayerId IS NOT NULL
  UNION ALL SELECT game_id, p.eventId, p.details.blockingPlayerId, 'blocks', 1
  FROM play_rows WHERE p.typeDescKey = 'blocked-shot' AND p.details.blockingPlayerId IS NOT NULL
  UNION ALL SELECT game_id, p.eventId, p.details.committedByPlayerId, 'penalty_minutes', coalesce(p.details.duration, 0)
  FROM play_rows WHERE p.typeDescKey = 'penalty' AND p.details.committedByPlayerId IS NOT NULL
),
totals AS (
  SELECT game_id, player_id,
    CAST(sum(CASE WHEN stat = 'faceoff_wins' THEN amount ELSE 0 END) AS BIGINT) AS faceoff_wins,
    CAST(sum(CASE WHEN stat = 'faceoff_losses' THEN amount ELSE 0 END) AS BIGINT) AS faceoff_losses,
    CAST(sum(CASE WHEN stat = 'hits' THEN amount ELSE 0 END) AS BIGINT) AS hits,
    CAST(sum(CASE WHEN stat = 'blocks' THEN amount ELSE 0 END) AS BIGINT) AS blocks,
    CAST(sum(CASE WHEN stat = 'penalty_minutes' THEN amount ELSE 0 END) AS BIGINT) AS penalty_minutes
  FROM credits GROUP BY game_id, player_id
),
skater_game_stats AS (
  SELECT s.player_id, s.game_id, s.toi,
    CAST(coalesce(t.faceoff_wins, 0) AS INTEGER) AS faceoff_wins,
    CAST(coalesce(t.faceoff_losses, 0) AS INTEGER) AS faceoff_losses,
    CAST(coalesce(t.hits, 0) AS INTEGER) AS hits,
    CAST(coalesce(t.blocks, 0) AS INTEGER) AS blocks,
    CAST(coalesce(t.penalty_minutes, 0) AS INTEGER) AS penalty_minutes,
    s.shots, s.plus_minus, s.team_abbrev
  FROM skaters s LEFT JOIN totals t ON t.game_id = s.game_id AND t.player_id = s.player_id
),
blocks AS (
  SELECT game_id, unnest(coalesce(summary.scoring, [])) AS b FROM story_latest
  WHERE game_id IN (SELECT id FROM {load_box})
),
goal_rows AS (SELECT game_id, b.periodDescriptor.number AS period, unnest(coalesce(b.goals, [])) AS g FROM blocks),
goals AS (
  SELECT CAST(game_id AS VARCHAR) || '_' || CAST(g.eventId AS VARCHAR) AS goal_id, game_id,
         g.playerId AS player_id, period, g.timeInPeriod AS time_in_period,
         lower(coalesce(g.strength, '')) AS goal_type, CAST(NULL AS BIGINT) AS goalie_id,
         g.highlightClipSharingUrl AS video_link
  FROM goal_rows
),
listed_assists AS (
  SELECT game_id, goal_id, a.playerId AS player_id, pos FROM (
    SELECT game_id, CAST(game_id AS VARCHAR) || '_' || CAST(g.eventId AS VARCHAR) AS goal_id,
           unnest(coalesce(g.assists, [])) AS a, generate_subscripts(coalesce(g.assists, []), 1) - 1 AS pos
    FROM goal_rows)
),
assists AS (
  SELECT player_id, goal_id, CASE WHEN max(pos) = 0 THEN 'primary' ELSE 'secondary' END AS assist_type, game_id
  FROM listed_assists GROUP BY game_id, goal_id, player_id
),
games AS (
  SELECT id AS game_id, TRY_CAST(gameDate AS DATE) AS game_date, homeTeam.abbrev AS home_team_abbrev,
         awayTeam.abbrev AS away_team_abbrev, CAST(NULL AS INTEGER) AS home_score, CAST(NULL AS INTEGER) AS away_score,
         gameOutcome.lastPeriodType IS DISTINCT FROM 'REG' AS ot,
         gameOutcome.lastPeriodType IS NOT DISTINCT FROM 'SHO' AS shootout
  FROM {load_box}
)"""


_PLAYER_COLS = """
  {id} AS player_id, {e}{pos} AS position_code, {e}firstName."default" AS first_name,
  {e}lastName."default" AS last_name, {e}shootsCatches AS shoots_catches, {team} AS current_team_abbrev,
  {bd} AS birthdate, {e}heightInInches AS height_inches, {e}weightInPounds AS weight_lbs,
  {e}sweaterNumber AS sweater_number, {e}birthCountry AS birth_country, {e}headshot AS headshot_url"""

_ROSTER_ENTRIES = """
roster_entries AS (
  SELECT seq, season, team_abbrev, unnest(e) AS e, generate_subscripts(e, 1) - 1 AS slot FROM (
    SELECT DISTINCT ON (seq) seq, season, team_abbrev,
           coalesce(forwards, []) || coalesce(defensemen, []) || coalesce(goalies, []) AS e
    FROM roster_docs)
)"""

_DIMENSIONS = (
    """
team_rows AS MATERIALIZED (
  SELECT seq, abbr AS team_abbrev, name AS team_name, conference.name AS conference, division.name AS division,
         logo AS logo_url
  FROM team_docs
),
teams AS (
  SELECT team_abbrev, team_name, conference, division, logo_url FROM team_rows
  WHERE team_abbrev IS NOT NULL AND team_name IS NOT NULL AND conference IS NOT NULL AND division IS NOT NULL
    AND logo_url IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY team_abbrev ORDER BY seq DESC) = 1
),"""
    + _ROSTER_ENTRIES
    + """,
roster_players AS (
  SELECT """
    + _PLAYER_COLS.format(id="e.id", e="e.", pos="positionCode", team="team_abbrev", bd=_iso("e.birthDate"))
    + """
  FROM roster_entries
  WHERE e.id IS NOT NULL AND e.positionCode IS NOT NULL AND e.firstName."default" IS NOT NULL
    AND e.lastName."default" IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY e.id ORDER BY seq DESC, slot DESC) = 1
)"""
)


def loaded_state_sql(
    cutoff: str | None = "2026-01-09", manifest_only: bool = True, candidates: str | None = None
) -> str:
    """CTEs of a loaded state: teams, rosters and every complete, valid game
    (optionally only manifest games dated before `cutoff`, or only the game ids
    the `candidates` query lists), players synced."""
    manifest = "b.id IN (SELECT game_id FROM manifest_entries) AND" if manifest_only else ""
    if candidates:
        manifest += f" b.id IN ({candidates}) AND"
    before = f"TRY_CAST(b.gameDate AS DATE) < DATE '{cutoff}' AND" if cutoff else ""
    return (
        "WITH"
        + _LATEST
        + ","
        + _DIMENSIONS
        + f""",
loaded_box AS (
  SELECT b.* FROM box_latest b
  WHERE {manifest} {before}
    b.id IN (SELECT game_id FROM play_docs) AND b.id IN (SELECT game_id FROM story_docs)
    AND {_VALID_BOX}
),"""
        + _game_tables("loaded_box")
        + """,
appearing AS (SELECT player_id FROM skaters UNION SELECT player_id FROM goalie_game_stats),
profile_rows AS MATERIALIZED (
  SELECT seq, """
        + _PLAYER_COLS.format(id="player_id", e="", pos="position", team="currentTeamAbbrev", bd=_iso("birthDate"))
        + """
  FROM profile_docs
),
profile_updates AS (
  SELECT * EXCLUDE (seq) FROM profile_rows
  WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND player_id IN (SELECT player_id FROM appearing)
  QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY seq DESC) = 1
),
players AS (
  SELECT * FROM roster_players WHERE player_id NOT IN (SELECT player_id FROM profile_updates)
  UNION ALL SELECT * FROM profile_updates
)"""
    )


# The loaded state: teams, rosters and the backfill as of 2026-01-10 (cutoff
# 2026-01-09), with players synced from profiles.
SEASON_STATE_SQL = loaded_state_sql("2026-01-09", manifest_only=True)


def summary_sql(facts_filter: str = "TRUE") -> str:
    """The summary with player_id over the CTEs of a loaded state."""
    return _summary(facts_filter)


SUMMARY_COLUMNS_SQL = (
    "first_name, last_name, team_name, position, weight, height, games_played, goals, assists, "
    "power_play_goals, short_handed_goals, power_play_assists, short_handed_assists, penalty_minutes, "
    "faceoff_wins, faceoff_losses, hattricks, shots_on_goal, hits, blocks"
)


def _summary(facts_filter: str = "TRUE") -> str:
    return f"""
SELECT p.player_id, p.first_name, p.last_name, t.team_name, p.position_code AS position,
  p.weight_lbs AS weight, p.height_inches AS height,
  CAST(coalesce(s.games_played, 0) AS BIGINT) AS games_played,
  CAST(coalesce(g.goals, 0) AS BIGINT) AS goals,
  CAST(coalesce(a.assists, 0) AS BIGINT) AS assists,
  CAST(coalesce(g.ppg, 0) AS BIGINT) AS power_play_goals,
  CAST(coalesce(g.shg, 0) AS BIGINT) AS short_handed_goals,
  CAST(coalesce(a.ppa, 0) AS BIGINT) AS power_play_assists,
  CAST(coalesce(a.sha, 0) AS BIGINT) AS short_handed_assists,
  s.penalty_minutes, s.faceoff_wins, s.faceoff_losses,
  CAST(coalesce(h.hattricks, 0) AS BIGINT) AS hattricks,
  s.shots AS shots_on_goal, s.hits, s.blocks
FROM players p
LEFT JOIN teams t ON t.team_abbrev = p.current_team_abbrev
LEFT JOIN (
  SELECT player_id, count(DISTINCT game_id) AS games_played,
    CAST(sum(penalty_minutes) AS BIGINT) AS penalty_minutes, CAST(sum(faceoff_wins) AS BIGINT) AS faceoff_wins,
    CAST(sum(faceoff_losses) AS BIGINT) AS faceoff_losses, CAST(sum(shots) AS BIGINT) AS shots,
    CAST(sum(hits) AS BIGINT) AS hits, CAST(sum(blocks) AS BIGINT) AS blocks
  FROM skater_game_stats WHERE {facts_filter} GROUP BY player_id
) s ON s.player_id = p.player_id
LEFT JOIN (
  SELECT player_id, count(*) AS goals, count(*) FILTER (WHERE goal_type = 'powerplay') AS ppg,
    count(*) FILTER (WHERE goal_type = 'short handed') AS shg
  FROM goals WHERE {facts_filter} GROUP BY player_id
) g ON g.player_id = p.player_id
LEFT JOIN (
  SELECT a.player_id, count(*) AS assists, count(*) FILTER (WHERE g.goal_type = 'powerplay') AS ppa,
    count(*) FILTER (WHERE g.goal_type = 'short handed') AS sha
  FROM assists a LEFT JOIN goals g ON g.goal_id = a.goal_id WHERE {facts_filter.replace('game_id', 'a.game_id')}
  GROUP BY a.player_id
) a ON a.player_id = p.player_id
LEFT JOIN (
  SELECT player_id, count(*) FILTER (WHERE n >= 3) AS hattricks
  FROM (SELECT player_id, game_id, count(*) AS n FROM goals WHERE {facts_filter} GROUP BY player_id, game_id)
  GROUP BY player_id
) h ON h.player_id = p.player_id
WHERE p.position_code <> 'G'"""


_SUMMARY_COLUMNS = (
    "first_name, last_name, team_name, position, weight, height, games_played, goals, assists, "
    "power_play_goals, short_handed_goals, power_play_assists, short_handed_assists, penalty_minutes, "
    "faceoff_wins, faceoff_losses, hattricks, shots_on_goal, hits, blocks"
)

PLAYER_SUMMARY_SQL = (
    SEASON_STATE_SQL
    + ", summary AS ("
    + _summary()
    + f")\nSELECT {_SUMMARY_COLUMNS} FROM summary ORDER BY goals DESC, last_name, first_name, player_id"
)

PLAYER_SEASON_SUMMARY_SQL = (
    SEASON_STATE_SQL
    + ", summary AS ("
    + _summary("game_id // 100000000 = 2024")
    + f")\nSELECT 2024 AS season, {_SUMMARY_COLUMNS} FROM summary"
)

RANKED_SUMMARY_SQL = (
    SEASON_STATE_SQL
    + ", summary AS ("
    + _summary()
    + """)
SELECT player_id, CAST(row_number() OVER (ORDER BY goals DESC, last_name, first_name, player_id) AS INTEGER) AS rank,
       first_name, last_name, goals
FROM summary"""
)

GOAL_LEADERS_SQL = (
    "SELECT rank, player_id, first_name, last_name, goals FROM ("
    + RANKED_SUMMARY_SQL
    + ") WHERE rank <= 10"
)

PLAYER_LOOKUP_SQL = (
    SEASON_STATE_SQL
    + """,
all_sides AS (
  SELECT playerByGameStats.homeTeam AS side FROM box_latest WHERE playerByGameStats IS NOT NULL
  UNION ALL SELECT playerByGameStats.awayTeam FROM box_latest WHERE playerByGameStats IS NOT NULL
),
lookups AS (
  SELECT DISTINCT CAST(x.playerId AS VARCHAR) AS lookup FROM (
    SELECT unnest(coalesce(side.forwards, [])) AS x FROM all_sides
    UNION ALL SELECT unnest(coalesce(side.defense, [])) FROM all_sides) WHERE x.playerId IS NOT NULL
  UNION
  SELECT DISTINCT CAST(x.playerId AS VARCHAR) FROM (SELECT unnest(coalesce(side.goalies, [])) AS x FROM all_sides)
  WHERE x.playerId IS NOT NULL
  UNION SELECT 'abc' UNION SELECT ''
)
SELECT l.lookup, p.first_name, p.last_name FROM lookups l
JOIN players p ON regexp_full_match(l.lookup, '[0-9]+') AND TRY_CAST(l.lookup AS BIGINT) = p.player_id"""
)

PLAYER_TEAM_NAMES_SQL = (
    SEASON_STATE_SQL
    + """
SELECT p.player_id, p.current_team_abbrev, t.team_name
FROM players p LEFT JOIN teams t ON t.team_abbrev = p.current_team_abbrev"""
)

GOALS_PER_GAME_SQL = SEASON_STATE_SQL + """
SELECT player_id, game_id, count(*) AS goals FROM goals GROUP BY player_id, game_id"""

GAMES_AND_GOALS_SQL = SEASON_STATE_SQL + """
SELECT coalesce(s.player_id, g.player_id) AS player_id, coalesce(s.n, 0) AS games_played, coalesce(g.n, 0) AS goals
FROM (SELECT player_id, count(DISTINCT game_id) AS n FROM skater_game_stats GROUP BY player_id) s
FULL JOIN (SELECT player_id, count(DISTINCT goal_id) AS n FROM goals GROUP BY player_id) g
  ON g.player_id = s.player_id"""

GOALS_BY_STRENGTH_SQL = SEASON_STATE_SQL + """
SELECT player_id, count(*) FILTER (WHERE goal_type = 'powerplay') AS power_play_goals,
       count(*) FILTER (WHERE goal_type = 'short handed') AS short_handed_goals
FROM goals GROUP BY player_id"""

ASSIST_TOTALS_SQL = SEASON_STATE_SQL + """
SELECT a.player_id, count(*) AS assists,
       count(*) FILTER (WHERE g.goal_type = 'powerplay') AS power_play_assists,
       count(*) FILTER (WHERE g.goal_type = 'short handed') AS short_handed_assists
FROM assists a LEFT JOIN goals g ON g.goal_id = a.goal_id GROUP BY a.player_id"""

STAT_TOTALS_SQL = SEASON_STATE_SQL + """
SELECT player_id, CAST(sum(penalty_minutes) AS BIGINT) AS penalty_minutes,
  CAST(sum(faceoff_wins) AS BIGINT) AS faceoff_wins, CAST(sum(faceoff_losses) AS BIGINT) AS faceoff_losses,
  CAST(sum(shots) AS BIGINT) AS shots, CAST(sum(hits) AS BIGINT) AS hits, CAST(sum(blocks) AS BIGINT) AS blocks
FROM skater_game_stats GROUP BY player_id"""

HAT_TRICKS_SQL = SEASON_STATE_SQL + """
SELECT player_id, count(*) FILTER (WHERE n >= 3) AS hattricks
FROM (SELECT player_id, game_id, count(*) AS n FROM goals GROUP BY player_id, game_id) GROUP BY player_id"""

SELF_ASSISTED_GOALS_SQL = SEASON_STATE_SQL + """
SELECT g.goal_id, g.game_id, g.player_id, a.assist_type
FROM goals g JOIN assists a ON a.goal_id = g.goal_id AND a.player_id = g.player_id"""

ASSISTED_GOALS_BY_TYPE_SQL = SEASON_STATE_SQL + """
SELECT player_id,
  count(*) FILTER (WHERE goal_id IN (SELECT goal_id FROM assists)) AS assisted_goals,
  count(*) FILTER (WHERE goal_id IN (SELECT goal_id FROM assists) AND goal_type = 'powerplay') AS assisted_power_play_goals,
  count(*) FILTER (WHERE goal_id IN (SELECT goal_id FROM assists) AND goal_type = 'short handed')
    AS assisted_short_handed_goals
FROM goals GROUP BY player_id"""

SKATER_GAME_STATS_SQL = SEASON_STATE_SQL + "\nSELECT * FROM skater_game_stats"

BACKFILL_GAMES_SQL = SEASON_STATE_SQL + "\nSELECT * FROM games"

SYNC_PLAYERS_SQL = SEASON_STATE_SQL + "\nSELECT * FROM players"

GAME_SCORES_SQL = SEASON_STATE_SQL + """,
scored AS (
  SELECT g.game_id, s.team_abbrev FROM goals g
  JOIN (SELECT DISTINCT game_id, player_id, team_abbrev FROM skater_game_stats) s
    ON s.game_id = g.game_id AND s.player_id = g.player_id
),
scores AS (
  SELECT ga.game_id,
    CAST((SELECT count(*) FROM scored x WHERE x.game_id = ga.game_id AND x.team_abbrev = ga.home_team_abbrev) AS INTEGER) AS home_score,
    CAST((SELECT count(*) FROM scored x WHERE x.game_id = ga.game_id AND x.team_abbrev = ga.away_team_abbrev) AS INTEGER) AS away_score
  FROM games ga
)
"""

GAME_SCORES_ONLY_SQL = GAME_SCORES_SQL + "SELECT * FROM scores"

TEAM_RECORDS_SQL = GAME_SCORES_SQL + """,
sided AS (
  SELECT g.home_team_abbrev AS team_abbrev, g.game_date, g.ot, s.home_score AS own, s.away_score AS opp
  FROM games g JOIN scores s USING (game_id)
  UNION ALL
  SELECT g.away_team_abbrev, g.game_date, g.ot, s.away_score, s.home_score FROM games g JOIN scores s USING (game_id)
)
SELECT team_abbrev,
  CAST(CASE WHEN month(game_date) >= 7 THEN year(game_date) ELSE year(game_date) - 1 END AS INTEGER) AS season,
  count(*) AS games, count(*) FILTER (WHERE own > opp) AS wins,
  count(*) FILTER (WHERE own < opp AND NOT ot) AS losses, count(*) FILTER (WHERE own < opp AND ot) AS ot_losses,
  2 * count(*) FILTER (WHERE own > opp) + count(*) FILTER (WHERE own < opp AND ot) AS points
FROM sided GROUP BY ALL"""

UPSERT_GAME_SCORES_SQL = GAME_SCORES_SQL + """
SELECT g.game_id, g.game_date, g.home_team_abbrev, g.away_team_abbrev, s.home_score, s.away_score, g.ot, g.shootout
FROM games g LEFT JOIN scores s USING (game_id)
UNION ALL
SELECT 1, NULL, NULL, NULL, 0, NULL, NULL, NULL"""

GOALIE_SUMMARY_SQL = SEASON_STATE_SQL + """
SELECT player_id, count(*) AS games, count(*) FILTER (WHERE started) AS starts,
  CAST(sum(saves) AS BIGINT) AS saves, CAST(sum(goals_allowed) AS BIGINT) AS goals_allowed,
  CAST(sum(shots_against) AS BIGINT) AS shots_against,
  CASE WHEN sum(shots_against) <> 0 THEN CAST(sum(saves) AS DOUBLE) / sum(shots_against) END AS save_pct
FROM goalie_game_stats GROUP BY player_id"""

PLAYER_GAME_LOG_SQL = SEASON_STATE_SQL + """
SELECT s.player_id, s.game_id, ga.game_date, s.team_abbrev,
  coalesce(g.n, 0) AS goals, coalesce(a.n, 0) AS assists, coalesce(g.n, 0) + coalesce(a.n, 0) AS points,
  s.shots, s.toi, s.penalty_minutes
FROM skater_game_stats s
LEFT JOIN games ga ON ga.game_id = s.game_id
LEFT JOIN (SELECT player_id, game_id, count(*) AS n FROM goals GROUP BY ALL) g
  ON g.player_id = s.player_id AND g.game_id = s.game_id
LEFT JOIN (SELECT player_id, game_id, count(*) AS n FROM assists GROUP BY ALL) a
  ON a.player_id = s.player_id AND a.game_id = s.game_id"""

TEAM_GAME_TOTALS_SQL = SEASON_STATE_SQL + """
SELECT game_id, team_abbrev, count(*) AS skaters, CAST(sum(shots) AS BIGINT) AS shots,
  CAST(sum(hits) AS BIGINT) AS hits, CAST(sum(blocks) AS BIGINT) AS blocks,
  CAST(sum(penalty_minutes) AS BIGINT) AS penalty_minutes, CAST(sum(faceoff_wins) AS BIGINT) AS faceoff_wins,
  CAST(sum(faceoff_losses) AS BIGINT) AS faceoff_losses
FROM skater_game_stats GROUP BY game_id, team_abbrev"""

PLAYER_TEAM_HISTORY_SQL = SEASON_STATE_SQL + """
SELECT l.player_id, l.team_abbrev, count(DISTINCT l.game_id) AS games,
  min(g.game_date) AS first_game_date, max(g.game_date) AS last_game_date
FROM (SELECT player_id, team_abbrev, game_id FROM skater_game_stats
      UNION ALL SELECT player_id, team_abbrev, game_id FROM goalie_game_stats) l
JOIN games g ON g.game_id = l.game_id
GROUP BY l.player_id, l.team_abbrev"""

DROPPED_CREDITS_SQL = SEASON_STATE_SQL + """
SELECT c.game_id, c.player_id, c.stat, count(*) AS credits, CAST(sum(c.amount) AS BIGINT) AS amount,
  EXISTS (SELECT 1 FROM goalie_game_stats g WHERE g.game_id = c.game_id AND g.player_id = c.player_id) AS is_goalie
FROM credits c
WHERE NOT EXISTS (SELECT 1 FROM skaters s WHERE s.game_id = c.game_id AND s.player_id = c.player_id)
GROUP BY c.game_id, c.player_id, c.stat"""

LOAD_TEAMS_SQL = "WITH" + _LATEST + "," + _DIMENSIONS + "\nSELECT * FROM teams"

LOAD_ROSTERS_SQL = "WITH" + _LATEST + "," + _DIMENSIONS + "\nSELECT * FROM roster_players"

EXPORT_SUMMARY_CSV_SQL = PLAYER_SUMMARY_SQL

CHECK_CONSTRAINTS_SQL = SEASON_STATE_SQL + """,
last_update AS (SELECT 'game_update' AS update_type, DATE '2026-01-08' AS last_date),
rules AS (
  SELECT 'teams' AS table_name, 'primary_key' AS rule,
    (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) n FROM teams GROUP BY team_abbrev HAVING count(*) > 1)) AS violations
  UNION ALL SELECT 'players', 'primary_key', (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) n FROM players GROUP BY player_id HAVING count(*) > 1))
  UNION ALL SELECT 'games', 'primary_key', (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) n FROM games GROUP BY game_id HAVING count(*) > 1))
  UNION ALL SELECT 'goals', 'primary_key', (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) n FROM goals GROUP BY goal_id HAVING count(*) > 1))
  UNION ALL SELECT 'assists', 'primary_key', (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) n FROM assists GROUP BY player_id, goal_id HAVING count(*) > 1))
  UNION ALL SELECT 'skater_game_stats', 'primary_key', (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) n FROM skater_game_stats GROUP BY player_id, game_id HAVING count(*) > 1))
  UNION ALL SELECT 'goalie_game_stats', 'primary_key', (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) n FROM goalie_game_stats GROUP BY player_id, game_id HAVING count(*) > 1))
  UNION ALL SELECT 'last_update', 'primary_key', (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) n FROM last_update GROUP BY update_type HAVING count(*) > 1))
  UNION ALL SELECT 'teams', 'not_null:team_name', (SELECT count(*) FROM teams WHERE team_name IS NULL)
  UNION ALL SELECT 'players', 'not_null:first_name', (SELECT count(*) FROM players WHERE first_name IS NULL)
  UNION ALL SELECT 'players', 'not_null:last_name', (SELECT count(*) FROM players WHERE last_name IS NULL)
  UNION ALL SELECT 'games', 'not_null:game_date', (SELECT count(*) FROM games WHERE game_date IS NULL)
  UNION ALL SELECT 'games', 'not_null:home_team_abbrev', (SELECT count(*) FROM games WHERE home_team_abbrev IS NULL)
  UNION ALL SELECT 'games', 'not_null:away_team_abbrev', (SELECT count(*) FROM games WHERE away_team_abbrev IS NULL)
  UNION ALL SELECT 'goals', 'not_null:game_id', (SELECT count(*) FROM goals WHERE game_id IS NULL)
  UNION ALL SELECT 'goals', 'not_null:player_id', (SELECT count(*) FROM goals WHERE player_id IS NULL)
  UNION ALL SELECT 'assists', 'not_null:player_id', (SELECT count(*) FROM assists WHERE player_id IS NULL)
  UNION ALL SELECT 'assists', 'not_null:goal_id', (SELECT count(*) FROM assists WHERE goal_id IS NULL)
  UNION ALL SELECT 'skater_game_stats', 'not_null:player_id', (SELECT count(*) FROM skater_game_stats WHERE player_id IS NULL)
  UNION ALL SELECT 'skater_game_stats', 'not_null:game_id', (SELECT count(*) FROM skater_game_stats WHERE game_id IS NULL)
  UNION ALL SELECT 'goalie_game_stats', 'not_null:player_id', (SELECT count(*) FROM goalie_game_stats WHERE player_id IS NULL)
  UNION ALL SELECT 'goalie_game_stats', 'not_null:game_id', (SELECT count(*) FROM goalie_game_stats WHERE game_id IS NULL)
  UNION ALL SELECT 'players', 'foreign_key:current_team_abbrev', (SELECT count(*) FROM players WHERE current_team_abbrev IS NOT NULL AND current_team_abbrev NOT IN (SELECT team_abbrev FROM teams))
  UNION ALL SELECT 'games', 'foreign_key:home_team_abbrev', (SELECT count(*) FROM games WHERE home_team_abbrev IS NOT NULL AND home_team_abbrev NOT IN (SELECT team_abbrev FROM teams))
  UNION ALL SELECT 'games', 'foreign_key:away_team_abbrev', (SELECT count(*) FROM games WHERE away_team_abbrev IS NOT NULL AND away_team_abbrev NOT IN (SELECT team_abbrev FROM teams))
  UNION ALL SELECT 'goals', 'foreign_key:game_id', (SELECT count(*) FROM goals WHERE game_id IS NOT NULL AND game_id NOT IN (SELECT game_id FROM games))
  UNION ALL SELECT 'goals', 'foreign_key:player_id', (SELECT count(*) FROM goals WHERE player_id IS NOT NULL AND player_id NOT IN (SELECT player_id FROM players))
  UNION ALL SELECT 'goals', 'foreign_key:goalie_id', (SELECT count(*) FROM goals WHERE goalie_id IS NOT NULL AND goalie_id NOT IN (SELECT player_id FROM players))
  UNION ALL SELECT 'assists', 'foreign_key:player_id', (SELECT count(*) FROM assists WHERE player_id IS NOT NULL AND player_id NOT IN (SELECT player_id FROM players))
  UNION ALL SELECT 'assists', 'foreign_key:goal_id', (SELECT count(*) FROM assists WHERE goal_id IS NOT NULL AND goal_id NOT IN (SELECT goal_id FROM goals))
  UNION ALL SELECT 'skater_game_stats', 'foreign_key:player_id', (SELECT count(*) FROM skater_game_stats WHERE player_id IS NOT NULL AND player_id NOT IN (SELECT player_id FROM players))
  UNION ALL SELECT 'skater_game_stats', 'foreign_key:game_id', (SELECT count(*) FROM skater_game_stats WHERE game_id IS NOT NULL AND game_id NOT IN (SELECT game_id FROM games))
  UNION ALL SELECT 'skater_game_stats', 'foreign_key:team_abbrev', (SELECT count(*) FROM skater_game_stats WHERE team_abbrev IS NOT NULL AND team_abbrev NOT IN (SELECT team_abbrev FROM teams))
  UNION ALL SELECT 'goalie_game_stats', 'foreign_key:player_id', (SELECT count(*) FROM goalie_game_stats WHERE player_id IS NOT NULL AND player_id NOT IN (SELECT player_id FROM players))
  UNION ALL SELECT 'goalie_game_stats', 'foreign_key:game_id', (SELECT count(*) FROM goalie_game_stats WHERE game_id IS NOT NULL AND game_id NOT IN (SELECT game_id FROM games))
  UNION ALL SELECT 'goalie_game_stats', 'foreign_key:team_abbrev', (SELECT count(*) FROM goalie_game_stats WHERE team_abbrev IS NOT NULL AND team_abbrev NOT IN (SELECT team_abbrev FROM teams))
)
SELECT table_name, rule, CAST(violations AS BIGINT) AS violations FROM rules"""

# -- jobs over the latest documents of every game ------------------------------

_ALL_GAMES = "WITH" + _LATEST + "," + _game_tables("box_latest")

FLATTEN_TEAMS_SQL = """
SELECT DISTINCT ON (seq) seq, abbr AS team_abbrev, name AS team_name, conference.name AS conference,
  division.name AS division, logo AS logo_url
FROM team_docs"""

FLATTEN_ROSTER_SQL = (
    "WITH"
    + _ROSTER_ENTRIES
    + "\nSELECT seq, CAST(slot AS INTEGER) AS slot, season, "
    + _PLAYER_COLS.format(id="e.id", e="e.", pos="positionCode", team="team_abbrev", bd=_iso("e.birthDate"))
    + "\nFROM roster_entries"
)

FLATTEN_PROFILES_SQL = (
    "SELECT DISTINCT ON (seq) seq, "
    + _PLAYER_COLS.format(id="player_id", e="", pos="position", team="currentTeamAbbrev", bd=_iso("birthDate"))
    + "\nFROM profile_docs"
)

BUILD_GAMES_SQL = _ALL_GAMES + "\nSELECT * FROM games WHERE game_id IN (SELECT id FROM box_latest WHERE gameOutcome IS NOT NULL)"

FLATTEN_SKATERS_SQL = _ALL_GAMES + "\nSELECT * FROM skaters"

FLATTEN_GOALIES_SQL = _ALL_GAMES + "\nSELECT * FROM goalie_game_stats"

PLAY_CREDITS_SQL = (
    "WITH" + _LATEST + "," + _game_tables("(SELECT game_id AS id FROM play_latest)")
    + "\nSELECT game_id, event_id, player_id, stat, CAST(amount AS INTEGER) AS amount FROM credits"
)

PLAY_TOTALS_SQL = "WITH" + _LATEST + "," + _game_tables("(SELECT game_id AS id FROM play_latest)") + "\nSELECT * FROM totals"

FLATTEN_GOALS_SQL = "WITH" + _LATEST + "," + _game_tables("(SELECT game_id AS id FROM story_latest)") + "\nSELECT * FROM goals"

FLATTEN_ASSISTS_SQL = (
    "WITH" + _LATEST + "," + _game_tables("(SELECT game_id AS id FROM story_latest)")
    + """
SELECT goal_id, CAST(pos AS INTEGER) AS position, player_id,
  CASE WHEN pos = 0 THEN 'primary' ELSE 'secondary' END AS assist_type
FROM listed_assists"""
)

READ_ID_MANIFEST_SQL = "SELECT game_id, min(season) AS season FROM manifest_entries GROUP BY game_id"

FLATTEN_SCHEDULE_SQL = """
SELECT TRY_CAST(schedule_date AS DATE) AS game_date, g.id AS game_id, max(g.gameType) AS game_type
FROM (SELECT schedule_date, unnest(games) AS g FROM schedule_docs WHERE games IS NOT NULL)
WHERE g.id IS NOT NULL GROUP BY ALL"""

LATEST_DOCUMENTS_SQL = """
SELECT 'team' AS feed, abbr AS doc_key, max(seq) AS latest_seq, count(DISTINCT seq) AS landings,
  arg_max(landed_at, seq) AS latest_landed_at FROM team_docs GROUP BY abbr
UNION ALL SELECT 'profile', CAST(player_id AS VARCHAR), max(seq), count(DISTINCT seq), arg_max(landed_at, seq)
  FROM profile_docs GROUP BY player_id
UNION ALL SELECT 'boxscore', CAST(id AS VARCHAR), max(seq), count(DISTINCT seq), arg_max(landed_at, seq)
  FROM boxscore_docs GROUP BY id
UNION ALL SELECT 'play', CAST(game_id AS VARCHAR), max(seq), count(DISTINCT seq), arg_max(landed_at, seq)
  FROM play_docs GROUP BY game_id
UNION ALL SELECT 'story', CAST(game_id AS VARCHAR), max(seq), count(DISTINCT seq), arg_max(landed_at, seq)
  FROM story_docs GROUP BY game_id
UNION ALL SELECT 'schedule', schedule_date, max(seq), count(DISTINCT seq), arg_max(landed_at, seq)
  FROM schedule_docs GROUP BY schedule_date"""

GAMES_BEFORE_CUTOFF_SQL = "WITH" + _LATEST + """
SELECT id AS game_id, TRY_CAST(gameDate AS DATE) AS game_date FROM box_latest
WHERE id IN (SELECT game_id FROM manifest_entries) AND TRY_CAST(gameDate AS DATE) < DATE '2024-12-31'"""

COMPLETE_GAMES_SQL = """
WITH known AS (
  SELECT game_id FROM manifest_entries UNION SELECT id FROM boxscore_docs UNION SELECT game_id FROM play_docs
  UNION SELECT game_id FROM story_docs
  UNION SELECT g.id FROM (SELECT unnest(games) AS g FROM schedule_docs WHERE games IS NOT NULL)
)
SELECT game_id,
  game_id IN (SELECT id FROM boxscore_docs) AS has_boxscore,
  game_id IN (SELECT game_id FROM play_docs) AS has_plays,
  game_id IN (SELECT game_id FROM story_docs) AS has_story,
  game_id IN (SELECT id FROM boxscore_docs) AND game_id IN (SELECT game_id FROM play_docs)
    AND game_id IN (SELECT game_id FROM story_docs) AS complete
FROM known WHERE game_id IS NOT NULL"""

CLASSIFY_PLAYERS_SQL = (
    "WITH" + _LATEST + "," + _DIMENSIONS + "," + _game_tables("box_latest")
    + """
SELECT DISTINCT a.player_id, CASE WHEN a.player_id IN (SELECT player_id FROM roster_players) THEN 'known' ELSE 'new' END AS status
FROM (SELECT player_id FROM skaters UNION SELECT player_id FROM goalie_game_stats) a WHERE a.player_id IS NOT NULL"""
)

PENDING_DATES_SQL = """
WITH dates AS (SELECT CAST(d AS DATE) AS pending_date FROM range(DATE '2025-12-21', DATE '2026-01-10', INTERVAL 1 DAY) t(d)),
docs AS (SELECT TRY_CAST(schedule_date AS DATE) AS pending_date, seq, games FROM schedule_docs WHERE games IS NOT NULL)
SELECT d.pending_date,
  (SELECT count(DISTINCT seq) FROM docs x WHERE x.pending_date = d.pending_date) AS documents,
  (SELECT count(DISTINCT g.id) FROM (SELECT unnest(games) AS g FROM docs x WHERE x.pending_date = d.pending_date)) AS scheduled_games
FROM dates d"""

LATE_DOCUMENTS_SQL = "WITH" + _LATEST + """,
dated AS (SELECT id AS game_id, TRY_CAST(gameDate AS DATE) AS game_date FROM box_latest
          WHERE TRY_CAST(gameDate AS DATE) <= DATE '2025-12-01'),
landed AS (
  SELECT id AS game_id, 'boxscore' AS feed, seq, landed_at FROM boxscore_docs
  UNION ALL SELECT game_id, 'play', seq, landed_at FROM play_docs
  UNION ALL SELECT game_id, 'story', seq, landed_at FROM story_docs
)
SELECT l.game_id, d.game_date, count(DISTINCT (l.feed, l.seq)) AS late_documents, max(l.landed_at) AS last_landed_at
FROM landed l JOIN dated d ON d.game_id = l.game_id
WHERE l.landed_at > TIMESTAMPTZ '2025-12-02 06:00:00+00'
GROUP BY l.game_id, d.game_date"""

GOAL_TYPE_LABELS_SQL = (
    "WITH" + _LATEST + "," + _game_tables("(SELECT game_id AS id FROM story_latest)")
    + """
SELECT g.strength, lower(coalesce(g.strength, '')) AS goal_type, count(*) AS goals,
  CASE WHEN lower(coalesce(g.strength, '')) = 'powerplay' THEN 'power_play'
       WHEN lower(coalesce(g.strength, '')) = 'short handed' THEN 'short_handed' ELSE 'other' END AS counted_as
FROM goal_rows GROUP BY g.strength"""
)

TOI_FORMATS_SQL = (
    _ALL_GAMES
    + """
SELECT CASE WHEN s.toi IS NULL THEN 'null' WHEN regexp_full_match(s.toi, '[0-9]+:[0-9]{2}') THEN 'mm:ss'
            WHEN regexp_full_match(s.toi, '[0-9]+') THEN 'seconds' ELSE 'other' END AS form,
  count(*) AS entries, CAST(sum("""
    + _toi("s.toi")
    + """) AS BIGINT) AS total_seconds
FROM skater_lines GROUP BY ALL"""
)

VALIDATE_FEEDS_SQL = (
    """
SELECT DISTINCT ON (feed, seq) feed, seq, doc_key FROM (
  SELECT 'team' AS feed, seq, abbr AS doc_key FROM team_docs
  WHERE NOT coalesce(abbr IS NOT NULL AND name IS NOT NULL AND conference.name IS NOT NULL
                     AND division.name IS NOT NULL AND logo IS NOT NULL, false)
  UNION ALL
  SELECT 'roster', seq, team_abbrev FROM roster_docs
  WHERE len(list_filter(coalesce(forwards, []) || coalesce(defensemen, []) || coalesce(goalies, []),
        lambda e: e.id IS NULL OR e.positionCode IS NULL OR e.firstName."default" IS NULL OR e.lastName."default" IS NULL)) > 0
  UNION ALL
  SELECT 'profile', seq, CAST(player_id AS VARCHAR) FROM profile_docs
  WHERE firstName."default" IS NULL OR lastName."default" IS NULL
  UNION ALL
  SELECT 'boxscore', seq, CAST(id AS VARCHAR) FROM boxscore_docs b WHERE NOT coalesce(b.id IS NOT NULL AND """
    + _VALID_BOX
    + """, false)
  UNION ALL
  SELECT 'story', seq, CAST(game_id AS VARCHAR) FROM story_docs
  WHERE len(list_filter(coalesce(summary.scoring, []), lambda b: b.periodDescriptor.number IS NULL
        OR len(list_filter(coalesce(b.goals, []), lambda g: g.eventId IS NULL OR g.playerId IS NULL
        OR len(list_filter(coalesce(g.assists, []), lambda a: a.playerId IS NULL)) > 0)) > 0)) > 0
  UNION ALL
  SELECT 'schedule', seq, schedule_date FROM schedule_docs
  WHERE games IS NULL OR len(list_filter(games, lambda g: g.id IS NULL)) > 0
)"""
)

PROFILE_CHANGES_SQL = """
WITH p AS (
  SELECT DISTINCT ON (seq) player_id, seq, landed_at, position, firstName."default" AS fn, lastName."default" AS ln,
    shootsCatches, currentTeamAbbrev, birthDate, heightInInches, weightInPounds, sweaterNumber, birthCountry, headshot
  FROM profile_docs
),
w AS (
  SELECT *,
    lag(position) OVER o AS p_position, lag(fn) OVER o AS p_fn, lag(ln) OVER o AS p_ln,
    lag(shootsCatches) OVER o AS p_sc, lag(currentTeamAbbrev) OVER o AS p_team, lag(birthDate) OVER o AS p_bd,
    lag(heightInInches) OVER o AS p_h, lag(weightInPounds) OVER o AS p_w, lag(sweaterNumber) OVER o AS p_sn,
    lag(birthCountry) OVER o AS p_bc, lag(headshot) OVER o AS p_hs, row_number() OVER o AS rn
  FROM p WINDOW o AS (PARTITION BY player_id ORDER BY seq)
),
c AS (
  SELECT player_id, seq, landed_at, list_filter([
    CASE WHEN position IS DISTINCT FROM p_position THEN 'position' END,
    CASE WHEN fn IS DISTINCT FROM p_fn THEN 'firstName' END,
    CASE WHEN ln IS DISTINCT FROM p_ln THEN 'lastName' END,
    CASE WHEN shootsCatches IS DISTINCT FROM p_sc THEN 'shootsCatches' END,
    CASE WHEN currentTeamAbbrev IS DISTINCT FROM p_team THEN 'currentTeamAbbrev' END,
    CASE WHEN birthDate IS DISTINCT FROM p_bd THEN 'birthDate' END,
    CASE WHEN heightInInches IS DISTINCT FROM p_h THEN 'heightInInches' END,
    CASE WHEN weightInPounds IS DISTINCT FROM p_w THEN 'weightInPounds' END,
    CASE WHEN sweaterNumber IS DISTINCT FROM p_sn THEN 'sweaterNumber' END,
    CASE WHEN birthCountry IS DISTINCT FROM p_bc THEN 'birthCountry' END,
    CASE WHEN headshot IS DISTINCT FROM p_hs THEN 'headshot' END], lambda x: x IS NOT NULL) AS changed
  FROM w WHERE rn > 1
)
SELECT * FROM c WHERE len(changed) > 0"""

# Schedule-driven refresh from a stored mark of 2025-12-01 as of 2026-01-10:
# pending dates 2025-12-02 .. 2026-01-09, cut before the first date that no
# schedule document with a games list covers.
_REFRESH_DATES = """
  SELECT CAST(d AS DATE) AS pd FROM range(DATE '{lo}', DATE '{hi}', INTERVAL 1 DAY) t(d)"""

_COVERED = "SELECT DISTINCT TRY_CAST(schedule_date AS DATE) FROM schedule_docs WHERE games IS NOT NULL"


def refresh_candidates_sql(lo: str, hi: str) -> str:
    """Ids of the games scheduled on the days from `lo` to before `hi`, up to the first day
    without a schedule document."""
    dates = _REFRESH_DATES.format(lo=lo, hi=hi)
    return f"""
  SELECT g.id FROM (SELECT TRY_CAST(schedule_date AS DATE) AS pd, unnest(games) AS g FROM schedule_docs
                    WHERE games IS NOT NULL)
  WHERE g.id IS NOT NULL AND pd IN ({dates})
    AND pd < coalesce((SELECT min(pd) FROM ({dates}) WHERE pd NOT IN ({_COVERED})), DATE '9999-12-31')"""


REFRESH_GAMES_SQL = (
    loaded_state_sql(cutoff=None, manifest_only=False, candidates=refresh_candidates_sql("2025-12-02", "2026-01-10"))
    + "\nSELECT * FROM games"
)

HIGH_WATER_MARK_SQL = (
    "WITH dates AS ("
    + _REFRESH_DATES.format(lo="2024-12-31", hi="2026-01-10")
    + f"""),
first_missing AS (SELECT min(pd) AS m FROM dates WHERE pd NOT IN ({_COVERED}))
SELECT 'game_update' AS update_type,
  greatest(DATE '2024-12-30', CAST(coalesce(m - INTERVAL 1 DAY, DATE '2026-01-09') AS DATE)) AS last_date
FROM first_missing"""
)

# Goals after loading every complete, valid game from the documents landed
# before 2025-12-01, then reloading those games twice from all documents: a
# game still valid on its newest documents has its newest story's goals, one
# that is no longer valid keeps the goals of the first load.
_EARLY = "landed_at < TIMESTAMPTZ '2025-12-01 00:00:00+00'"

LOAD_GAME_BATCH_SQL = f"""
WITH
early_box AS (SELECT * FROM boxscore_docs WHERE {_EARLY}
              QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1),
early_story AS (SELECT * FROM story_docs WHERE {_EARLY}
                QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY seq DESC) = 1),
whole_box AS (SELECT * FROM boxscore_docs QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1),
whole_story AS (SELECT * FROM story_docs QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY seq DESC) = 1),
first_loaded AS (
  SELECT b.id FROM early_box b
  WHERE b.id IN (SELECT game_id FROM play_docs WHERE {_EARLY})
    AND b.id IN (SELECT game_id FROM story_docs WHERE {_EARLY}) AND {_VALID_BOX}
),
reloaded AS (SELECT b.id FROM whole_box b WHERE b.id IN (SELECT id FROM first_loaded) AND {_VALID_BOX}),
src AS (
  SELECT game_id, summary FROM whole_story WHERE game_id IN (SELECT id FROM reloaded)
  UNION ALL
  SELECT game_id, summary FROM early_story
  WHERE game_id IN (SELECT id FROM first_loaded) AND game_id NOT IN (SELECT id FROM reloaded)
),
blocks AS (SELECT game_id, unnest(coalesce(summary.scoring, [])) AS b FROM src),
goal_rows AS (SELECT game_id, b.periodDescriptor.number AS period, unnest(coalesce(b.goals, [])) AS g FROM blocks)
SELECT CAST(game_id AS VARCHAR) || '_' || CAST(g.eventId AS VARCHAR) AS goal_id, game_id,
       g.playerId AS player_id, period, g.timeInPeriod AS time_in_period,
       lower(coalesce(g.strength, '')) AS goal_type, CAST(NULL AS BIGINT) AS goalie_id,
       g.highlightClipSharingUrl AS video_link
FROM goal_rows"""

GOALIE_GAME_LOG_SQL = SEASON_STATE_SQL + """
SELECT s.player_id, s.game_id, g.game_date, s.team_abbrev, s.saves, s.goals_allowed, s.shots_against, g.ot
FROM goalie_game_stats s JOIN games g USING (game_id)"""

TEAM_SPECIAL_TEAMS_SQL = SEASON_STATE_SQL + """,
scored AS (
  SELECT o.game_id, o.goal_type, l.team_abbrev
  FROM goals o JOIN (SELECT DISTINCT game_id, player_id, team_abbrev FROM skater_game_stats) l USING (game_id, player_id)
),
team_games AS (
  SELECT game_id, game_date, home_team_abbrev AS team, away_team_abbrev AS other FROM games
  UNION ALL SELECT game_id, game_date, away_team_abbrev, home_team_abbrev FROM games
)
SELECT team AS team_abbrev, CAST(year(game_date) - CASE WHEN month(game_date) >= 7 THEN 0 ELSE 1 END AS INTEGER) AS season,
  count(*) FILTER (WHERE s.team_abbrev = team AND goal_type = 'powerplay') AS power_play_goals_for,
  count(*) FILTER (WHERE s.team_abbrev = other AND goal_type = 'powerplay') AS power_play_goals_against,
  count(*) FILTER (WHERE s.team_abbrev = team AND goal_type = 'short handed') AS short_handed_goals_for,
  count(*) FILTER (WHERE s.team_abbrev = other AND goal_type = 'short handed') AS short_handed_goals_against
FROM team_games t LEFT JOIN scored s USING (game_id) GROUP BY ALL"""

PLAYER_POINTS_STREAKS_SQL = "WITH log AS (" + PLAYER_GAME_LOG_SQL + """),
numbered AS (
  SELECT player_id, points >= 1 AS scored, row_number() OVER (PARTITION BY player_id ORDER BY game_date, game_id)
    - row_number() OVER (PARTITION BY player_id, points >= 1 ORDER BY game_date, game_id) AS run
  FROM log
),
runs AS (SELECT player_id, CASE WHEN scored THEN count(*) ELSE 0 END AS n FROM numbered GROUP BY player_id, scored, run)
SELECT player_id, max(n) AS longest_streak FROM runs GROUP BY player_id"""

PLAYER_PROFILE_AT_GAME_SQL = SEASON_STATE_SQL + """,
lineup AS (
  SELECT DISTINCT player_id, game_id, game_date
  FROM (SELECT player_id, game_id FROM skater_game_stats UNION ALL SELECT player_id, game_id FROM goalie_game_stats)
  JOIN games USING (game_id)
),
known AS (
  SELECT l.player_id, l.game_id, l.game_date, max(p.seq) AS profile_seq
  FROM lineup l LEFT JOIN profile_docs p ON p.player_id = l.player_id AND p.landed_at < l.game_date::TIMESTAMPTZ
    AND p.firstName."default" IS NOT NULL AND p.lastName."default" IS NOT NULL
  GROUP BY ALL
)
SELECT k.*, r.* EXCLUDE (seq, player_id)
FROM known k LEFT JOIN (SELECT DISTINCT ON (seq) * FROM profile_rows) r ON r.seq = k.profile_seq"""

STALE_PLAYERS_SQL = SEASON_STATE_SQL + """,
newest AS (
  SELECT * FROM profile_rows WHERE first_name IS NOT NULL AND last_name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY seq DESC) = 1
),
compared AS (
  SELECT p.player_id, n.seq AS profile_seq, list_filter([""" + ", ".join(
    f"CASE WHEN p.{c} IS DISTINCT FROM n.{c} THEN '{c}' END"
    for c in PLAYER_COLUMNS[1:]
) + """], lambda x: x IS NOT NULL) AS changed
  FROM players p JOIN newest n USING (player_id)
)
SELECT * FROM compared WHERE len(changed) > 0"""

SCORING_PAIRS_SQL = SEASON_STATE_SQL + """,
credited AS (
  SELECT goal_id, player_id FROM goals WHERE goal_id IS NOT NULL UNION SELECT goal_id, player_id FROM assists
)
SELECT a.player_id AS player_a, b.player_id AS player_b, count(*) AS goals
FROM credited a JOIN credited b ON a.goal_id = b.goal_id AND a.player_id < b.player_id GROUP BY ALL"""

_GOAL_PLAYS = """,
goal_plays AS (
  SELECT game_id, p.eventId AS event_id, p.details.scoringPlayerId AS scorer_id, p.details.goalieInNetId AS goalie_id
  FROM (SELECT game_id, unnest(plays) AS p, generate_subscripts(plays, 1) AS place FROM play_latest
        WHERE game_id IN (SELECT id FROM loaded_box))
  WHERE p.typeDescKey = 'goal' AND p.eventId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY game_id, p.eventId ORDER BY place DESC) = 1
)"""

GOALS_WITH_GOALIES_SQL = SEASON_STATE_SQL + _GOAL_PLAYS + """
SELECT g.* REPLACE (p.goalie_id AS goalie_id)
FROM goals g LEFT JOIN goal_plays p ON g.goal_id = p.game_id || '_' || p.event_id"""

RECONCILE_GOALS_SQL = SEASON_STATE_SQL + _GOAL_PLAYS + """,
numbered_blocks AS (
  SELECT game_id, unnest(summary.scoring) AS b, generate_subscripts(summary.scoring, 1) AS block FROM story_latest
  WHERE game_id IN (SELECT id FROM loaded_box)
),
told AS (
  SELECT game_id, g.eventId AS event_id, g.playerId AS player_id
  FROM (SELECT game_id, block, unnest(b.goals) AS g, generate_subscripts(b.goals, 1) AS place FROM numbered_blocks)
  WHERE g.eventId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY game_id, g.eventId ORDER BY block DESC, place DESC) = 1
)
SELECT coalesce(t.game_id, p.game_id) AS game_id, coalesce(t.event_id, p.event_id) AS event_id,
  CASE WHEN p.game_id IS NULL THEN 'story_only' WHEN t.game_id IS NULL THEN 'play_only' ELSE 'scorer' END AS finding,
  t.player_id AS story_player_id, p.scorer_id AS play_player_id
FROM told t FULL JOIN goal_plays p ON p.game_id = t.game_id AND p.event_id = t.event_id
WHERE t.game_id IS NULL OR p.game_id IS NULL OR t.player_id IS DISTINCT FROM p.scorer_id"""

PLAYER_BY_ID_SQL = SEASON_STATE_SQL + """
SELECT player_id, first_name, last_name FROM players WHERE player_id = 8390003"""

REPAIR_LATE_GAMES_SQL = "WITH" + _LATEST + f""",
early_box AS (
  SELECT * FROM boxscore_docs WHERE landed_at < TIMESTAMPTZ '2025-02-02 06:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
),
early_story AS (
  SELECT * FROM story_docs WHERE landed_at < TIMESTAMPTZ '2025-02-02 06:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY seq DESC) = 1
),
first_load AS (
  SELECT b.id FROM early_box b
  WHERE b.id IN (SELECT game_id FROM manifest_entries) AND TRY_CAST(b.gameDate AS DATE) < DATE '2025-02-01'
    AND b.id IN (SELECT game_id FROM play_docs WHERE landed_at < TIMESTAMPTZ '2025-02-02 06:00:00+00')
    AND b.id IN (SELECT game_id FROM early_story) AND {_VALID_BOX}
),
late AS (
  SELECT id FROM boxscore_docs WHERE landed_at >= TIMESTAMPTZ '2025-02-02 06:00:00+00'
  UNION SELECT game_id FROM play_docs WHERE landed_at >= TIMESTAMPTZ '2025-02-02 06:00:00+00'
  UNION SELECT game_id FROM story_docs WHERE landed_at >= TIMESTAMPTZ '2025-02-02 06:00:00+00'
),
repaired AS (
  SELECT b.id, TRY_CAST(b.gameDate AS DATE) AS game_date FROM box_latest b
  WHERE b.id IN (SELECT id FROM late) AND b.id IN (SELECT game_id FROM manifest_entries)
    AND TRY_CAST(b.gameDate AS DATE) <= DATE '2025-01-31'
    AND b.id IN (SELECT game_id FROM play_docs) AND b.id IN (SELECT game_id FROM story_docs) AND {_VALID_BOX}
),
counts AS (
  SELECT 'before' AS load, game_id, summary FROM early_story WHERE game_id IN (SELECT id FROM first_load)
  UNION ALL SELECT 'after', game_id, summary FROM story_latest
),
goal_counts AS (
  SELECT load, game_id, list_sum(list_transform(coalesce(summary.scoring, []), lambda b: len(coalesce(b.goals, [])))) AS n FROM counts
)
SELECT r.id AS game_id, r.game_date, r.id IN (SELECT id FROM first_load) AS was_loaded,
  CAST(coalesce(b.n, 0) AS BIGINT) AS goals_before, CAST(coalesce(a.n, 0) AS BIGINT) AS goals_after
FROM repaired r
LEFT JOIN goal_counts b ON b.game_id = r.id AND b.load = 'before'
LEFT JOIN goal_counts a ON a.game_id = r.id AND a.load = 'after'"""

SCORING_SUMMARY_SQL = GAME_SCORES_SQL + """,
ordered AS (
  SELECT g.*, ga.game_date, ga.home_team_abbrev, ga.away_team_abbrev, s.home_score AS home_final, s.away_score AS away_final,
    EXISTS (SELECT 1 FROM skater_game_stats k WHERE k.game_id = g.game_id AND k.player_id = g.player_id AND k.team_abbrev = ga.home_team_abbrev) AS home,
    EXISTS (SELECT 1 FROM skater_game_stats k WHERE k.game_id = g.game_id AND k.player_id = g.player_id AND k.team_abbrev = ga.away_team_abbrev) AS away,
    row_number() OVER (PARTITION BY g.game_id ORDER BY g.period NULLS LAST,
      CASE WHEN regexp_full_match(g.time_in_period, '[0-9]+:[0-9]{2}')
        THEN CAST(split_part(g.time_in_period, ':', 1) AS BIGINT) * 60 + CAST(split_part(g.time_in_period, ':', 2) AS BIGINT) END NULLS LAST,
      TRY_CAST(split_part(g.goal_id, '_', 2) AS BIGINT) NULLS LAST, g.goal_id) AS place
  FROM goals g JOIN games ga USING (game_id) JOIN scores s USING (game_id)
),
running AS (
  SELECT o.*, CAST(count(*) FILTER (WHERE home) OVER w AS INTEGER) AS home_now, CAST(count(*) FILTER (WHERE away) OVER w AS INTEGER) AS away_now
  FROM ordered o WINDOW w AS (PARTITION BY game_id ORDER BY place ROWS UNBOUNDED PRECEDING)
),
story_blocks AS (SELECT game_id, unnest(summary.scoring) AS b FROM story_latest),
story_goals AS (SELECT game_id, unnest(b.goals) AS g FROM story_blocks),
helpers AS (
  SELECT game_id || '_' || g.eventId AS goal_id, unnest(g.assists).playerId AS player_id, generate_subscripts(g.assists, 1) AS place FROM story_goals
),
named AS (
  SELECT h.goal_id, list(p.first_name || ' ' || p.last_name ORDER BY h.place) AS assists
  FROM (SELECT goal_id, player_id, min(place) AS place FROM helpers GROUP BY ALL) h LEFT JOIN players p USING (player_id) GROUP BY h.goal_id
)
SELECT r.goal_id, r.game_id, r.game_date, r.home_team_abbrev, r.away_team_abbrev, r.period, r.time_in_period, r.goal_type,
  r.home_now AS home_score, r.away_now AS away_score,
  (r.home AND r.home_now = r.away_final + 1) OR (r.away AND r.away_now = r.home_final + 1) AS winning_goal,
  p.first_name || ' ' || p.last_name AS scorer, coalesce(n.assists, []) AS assists, r.video_link
FROM running r LEFT JOIN players p USING (player_id) LEFT JOIN named n ON n.goal_id = r.goal_id"""

FETCH_PLAN_SQL = "WITH" + _LATEST + f""",
listed AS (SELECT unnest(games).id AS game_id, {_iso("schedule_date")} AS d FROM schedule_docs),
known AS (
  SELECT game_id, max(d) AS d FROM (SELECT game_id, d FROM listed UNION ALL SELECT game_id, NULL FROM manifest_entries)
  WHERE game_id IS NOT NULL GROUP BY game_id
),
state AS (SELECT b.*, {_VALID_BOX} AS valid, {_iso("b.gameDate")} AS d FROM box_latest b),
due AS (
  SELECT k.game_id, s.id IS NOT NULL AS landed, coalesce(s.valid, false) AS valid FROM known k LEFT JOIN state s ON s.id = k.game_id
  WHERE coalesce(coalesce(s.d, k.d) < DATE '2026-01-10', true)
),
sides AS (
  SELECT unnest([playerByGameStats.homeTeam, playerByGameStats.awayTeam]) AS s FROM state WHERE valid AND id IN (SELECT game_id FROM due)
),
lineups AS (
  SELECT unnest(s.forwards).playerId AS player_id FROM sides UNION SELECT unnest(s.defense).playerId FROM sides
  UNION SELECT unnest(s.goalies).playerId FROM sides
),
dates AS (SELECT CAST(d AS DATE) AS d FROM range(DATE '2025-12-02', DATE '2026-01-10', INTERVAL 1 DAY) t(d))
SELECT 'schedule' AS feed, CAST(d AS VARCHAR) AS doc_key,
  CASE WHEN CAST(d AS VARCHAR) IN (SELECT schedule_date FROM schedule_docs) THEN 'invalid' ELSE 'missing' END AS reason
FROM dates WHERE CAST(d AS VARCHAR) NOT IN (SELECT schedule_date FROM schedule_docs WHERE games IS NOT NULL)
UNION ALL SELECT 'boxscore', CAST(game_id AS VARCHAR), CASE WHEN landed THEN 'invalid' ELSE 'missing' END FROM due WHERE NOT valid
UNION ALL SELECT 'play', CAST(game_id AS VARCHAR), 'missing' FROM due WHERE game_id NOT IN (SELECT game_id FROM play_docs)
UNION ALL SELECT 'story', CAST(game_id AS VARCHAR), 'missing' FROM due WHERE game_id NOT IN (SELECT game_id FROM story_docs)
UNION ALL SELECT 'profile', CAST(player_id AS VARCHAR),
  CASE WHEN player_id IN (SELECT player_id FROM profile_docs) THEN 'invalid' ELSE 'missing' END
FROM lineups WHERE player_id NOT IN (
  SELECT player_id FROM profile_docs WHERE firstName."default" IS NOT NULL AND lastName."default" IS NOT NULL)"""

# Job name -> statement of its result.
BY_JOB: dict[str, str] = {
    "player_summary": PLAYER_SUMMARY_SQL,
    "player_season_summary": PLAYER_SEASON_SUMMARY_SQL,
    "ranked_summary": RANKED_SUMMARY_SQL,
    "goal_leaders": GOAL_LEADERS_SQL,
    "player_lookup": PLAYER_LOOKUP_SQL,
    "player_team_names": PLAYER_TEAM_NAMES_SQL,
    "goals_per_game": GOALS_PER_GAME_SQL,
    "games_and_goals": GAMES_AND_GOALS_SQL,
    "goals_by_strength": GOALS_BY_STRENGTH_SQL,
    "assist_totals": ASSIST_TOTALS_SQL,
    "stat_totals": STAT_TOTALS_SQL,
    "hat_tricks": HAT_TRICKS_SQL,
    "self_assisted_goals": SELF_ASSISTED_GOALS_SQL,
    "assisted_goals_by_type": ASSISTED_GOALS_BY_TYPE_SQL,
    "skater_game_stats": SKATER_GAME_STATS_SQL,
    "backfill_games": BACKFILL_GAMES_SQL,
    "refresh_games": REFRESH_GAMES_SQL,
    "load_game_batch": LOAD_GAME_BATCH_SQL,
    "high_water_mark": HIGH_WATER_MARK_SQL,
    "sync_players": SYNC_PLAYERS_SQL,
    "game_scores": GAME_SCORES_ONLY_SQL,
    "team_records": TEAM_RECORDS_SQL,
    "upsert_game_scores": UPSERT_GAME_SCORES_SQL,
    "goalie_summary": GOALIE_SUMMARY_SQL,
    "player_game_log": PLAYER_GAME_LOG_SQL,
    "team_game_totals": TEAM_GAME_TOTALS_SQL,
    "player_team_history": PLAYER_TEAM_HISTORY_SQL,
    "dropped_credits": DROPPED_CREDITS_SQL,
    "load_teams": LOAD_TEAMS_SQL,
    "load_rosters": LOAD_ROSTERS_SQL,
    "export_summary_csv": EXPORT_SUMMARY_CSV_SQL,
    "check_constraints": CHECK_CONSTRAINTS_SQL,
    "flatten_teams": FLATTEN_TEAMS_SQL,
    "flatten_roster": FLATTEN_ROSTER_SQL,
    "flatten_profiles": FLATTEN_PROFILES_SQL,
    "build_games": BUILD_GAMES_SQL,
    "flatten_skaters": FLATTEN_SKATERS_SQL,
    "flatten_goalies": FLATTEN_GOALIES_SQL,
    "play_credits": PLAY_CREDITS_SQL,
    "play_totals": PLAY_TOTALS_SQL,
    "flatten_goals": FLATTEN_GOALS_SQL,
    "flatten_assists": FLATTEN_ASSISTS_SQL,
    "read_id_manifest": READ_ID_MANIFEST_SQL,
    "flatten_schedule": FLATTEN_SCHEDULE_SQL,
    "latest_documents": LATEST_DOCUMENTS_SQL,
    "games_before_cutoff": GAMES_BEFORE_CUTOFF_SQL,
    "complete_games": COMPLETE_GAMES_SQL,
    "classify_players": CLASSIFY_PLAYERS_SQL,
    "pending_dates": PENDING_DATES_SQL,
    "late_documents": LATE_DOCUMENTS_SQL,
    "goal_type_labels": GOAL_TYPE_LABELS_SQL,
    "toi_formats": TOI_FORMATS_SQL,
    "validate_feeds": VALIDATE_FEEDS_SQL,
    "profile_changes": PROFILE_CHANGES_SQL,
    "goalie_game_log": GOALIE_GAME_LOG_SQL,
    "team_special_teams": TEAM_SPECIAL_TEAMS_SQL,
    "player_points_streaks": PLAYER_POINTS_STREAKS_SQL,
    "player_profile_at_game": PLAYER_PROFILE_AT_GAME_SQL,
    "stale_players": STALE_PLAYERS_SQL,
    "scoring_pairs": SCORING_PAIRS_SQL,
    "goals_with_goalies": GOALS_WITH_GOALIES_SQL,
    "reconcile_goals": RECONCILE_GOALS_SQL,
    "player_by_id": PLAYER_BY_ID_SQL,
    "repair_late_games": REPAIR_LATE_GAMES_SQL,
    "scoring_summary": SCORING_SUMMARY_SQL,
    "fetch_plan": FETCH_PLAN_SQL,
}
