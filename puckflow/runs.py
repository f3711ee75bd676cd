"""Ready-to-run jobs over one landing folder.

Every function takes a SparkSession and the folder holding the landed tables
and returns a DataFrame. Reports read stored tables: the first one loads the
folder (teams, rosters, the backfill as of the given day, players synced from
profiles) into a warehouse under the session's shared folder
(`spark.checkpoint.dir`), which later reports on the same folder use too. Load
jobs write a fresh warehouse and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from puckflow.operators import chances, credits, flatten, goals, merge, quality, reports, standings, summary
from puckflow.operators.latest import latest_documents as _latest_documents
from puckflow.operators.latest import latest_per_key
from puckflow.plans import incremental, jobs
from puckflow.plans.loading import FeedDocs, GameDocs, appearing_players, games_before
from puckflow.plans.dates import DEFAULT_AS_OF, cutoff_of
from puckflow.plans.state import StoredTables, load_season, stored_tables
from puckflow.plans.store import new_warehouse
from puckflow.schemas import FEED_KEYS, PRIMARY_KEYS, columns
from puckflow.sources.landed import Landing, distinct_manifest
from puckflow.sources.sinks import export_csv, read_csv

SUMMARY_DDL = (
    "first_name string, last_name string, team_name string, position string, weight int, "
    "height int, games_played bigint, goals bigint, assists bigint, power_play_goals bigint, "
    "short_handed_goals bigint, power_play_assists bigint, short_handed_assists bigint, "
    "penalty_minutes bigint, faceoff_wins bigint, faceoff_losses bigint, hattricks bigint, "
    "shots_on_goal bigint, hits bigint, blocks bigint"
)


def _state(spark: SparkSession, landing_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> StoredTables:
    return stored_tables(Landing(spark, landing_dir), as_of)


def _summary_tables(st: StoredTables):
    return st.players, st.teams, st.skater_game_stats, st.goals, st.assists


def _latest(spark: SparkSession, landing_dir: str) -> GameDocs:
    l = Landing(spark, landing_dir)
    return GameDocs.latest(l.boxscores, l.plays, l.stories)


def _loaded_docs(spark: SparkSession, landing_dir: str, feed: str, slim=lambda docs: docs) -> DataFrame:
    """The latest play or story document of every loaded game."""
    l = Landing(spark, landing_dir)
    return latest_per_key(slim(l.feed(feed)), "game_id", only=stored_tables(l).games.select("game_id"))


# -- the summary and its measures ---------------------------------------------


def player_summary(spark: SparkSession, landing_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The per-player season summary (20 columns, one row per non-goalie) in
    summary order: goals descending, last name, first name."""
    return summary.player_summary(*_summary_tables(_state(spark, landing_dir, as_of)))


def player_season_summary(
    spark: SparkSession, landing_dir: str, season: int = 2024, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """The summary over one season's games, every non-goalie kept."""
    return summary.player_season_summary(*_summary_tables(_state(spark, landing_dir, as_of)), season=season)


def ranked_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each summary row's 1-based position in summary order."""
    st = _state(spark, landing_dir)
    return summary.ranked_summary(spark, summary.player_summary_by_id(*_summary_tables(st)))


def goal_leaders(spark: SparkSession, landing_dir: str, top: int = 10) -> DataFrame:
    """The top goal scorers in summary order."""
    return summary.goal_leaders(summary.player_summary_by_id(*_summary_tables(_state(spark, landing_dir))), top)


def player_lookup(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Names of players looked up by id text: every line-up id of the latest box
    scores, plus texts that are not ids."""
    st = _state(spark, landing_dir)
    ids = appearing_players(_latest(spark, landing_dir).box).select(
        F.col("player_id").cast("string").alias("lookup")
    )
    extra = spark.createDataFrame([("abc",), ("",)], "lookup string")
    return summary.player_lookup(st.players, ids.union(extra))


def player_by_id(spark: SparkSession, landing_dir: str, player_id: str = "8390003") -> DataFrame:
    """The stored name of one player, or no row if the text is not the id of one."""
    return summary.player_by_id(_state(spark, landing_dir).players, player_id)


def player_team_names(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every player with the current team's name, or null."""
    st = _state(spark, landing_dir)
    return summary.player_team_names(st.players, st.teams).select(
        "player_id", "current_team_abbrev", "team_name"
    )


def goals_per_game(spark: SparkSession, landing_dir: str) -> DataFrame:
    return summary.goals_per_game(_state(spark, landing_dir).goals)


def games_and_goals(spark: SparkSession, landing_dir: str) -> DataFrame:
    st = _state(spark, landing_dir)
    return summary.games_and_goals(st.skater_game_stats, st.goals)


def goals_by_strength(spark: SparkSession, landing_dir: str) -> DataFrame:
    return summary.goals_by_strength(_state(spark, landing_dir).goals)


def assist_totals(spark: SparkSession, landing_dir: str) -> DataFrame:
    st = _state(spark, landing_dir)
    return summary.assist_totals(st.assists, st.goals)


def stat_totals(spark: SparkSession, landing_dir: str) -> DataFrame:
    return summary.stat_totals(_state(spark, landing_dir).skater_game_stats)


def hat_tricks(spark: SparkSession, landing_dir: str) -> DataFrame:
    return summary.hat_tricks(_state(spark, landing_dir).goals)


def self_assisted_goals(spark: SparkSession, landing_dir: str) -> DataFrame:
    st = _state(spark, landing_dir)
    return summary.self_assisted_goals(st.goals, st.assists)


def assisted_goals_by_type(spark: SparkSession, landing_dir: str) -> DataFrame:
    st = _state(spark, landing_dir)
    return summary.assisted_goals_by_type(st.goals, st.assists)


# -- flattening the feeds -------------------------------------------------------


def flatten_teams(spark: SparkSession, landing_dir: str) -> DataFrame:
    return flatten.flatten_teams(Landing(spark, landing_dir).teams)


def flatten_roster(spark: SparkSession, landing_dir: str) -> DataFrame:
    return flatten.flatten_roster(Landing(spark, landing_dir).rosters)


def flatten_profiles(spark: SparkSession, landing_dir: str) -> DataFrame:
    return flatten.flatten_profiles(Landing(spark, landing_dir).profiles)


def build_games(spark: SparkSession, landing_dir: str) -> DataFrame:
    return flatten.build_games(_latest(spark, landing_dir).box)


def flatten_skaters(spark: SparkSession, landing_dir: str) -> DataFrame:
    return flatten.flatten_skaters(_latest(spark, landing_dir).box)


def flatten_goalies(spark: SparkSession, landing_dir: str) -> DataFrame:
    return flatten.flatten_goalies(_latest(spark, landing_dir).box)


def play_credits(spark: SparkSession, landing_dir: str) -> DataFrame:
    return credits.play_credits(_latest(spark, landing_dir).plays)


def play_totals(spark: SparkSession, landing_dir: str) -> DataFrame:
    return credits.play_totals(credits.play_credits(_latest(spark, landing_dir).plays))


def skater_game_stats(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _state(spark, landing_dir).skater_game_stats.select(*columns("skater_game_stats"))


def flatten_goals(spark: SparkSession, landing_dir: str) -> DataFrame:
    return flatten.flatten_goals(_latest(spark, landing_dir).stories)


def flatten_assists(spark: SparkSession, landing_dir: str) -> DataFrame:
    return flatten.flatten_assists(_latest(spark, landing_dir).stories).drop("game_id")


def flatten_schedule(spark: SparkSession, landing_dir: str) -> DataFrame:
    return flatten.flatten_schedule(Landing(spark, landing_dir).schedules)


def read_id_manifest(spark: SparkSession, landing_dir: str) -> DataFrame:
    return distinct_manifest(Landing(spark, landing_dir).manifest())


def latest_documents(spark: SparkSession, landing_dir: str) -> DataFrame:
    l = Landing(spark, landing_dir)
    feeds = {f: (l.feed(f), FEED_KEYS[f]) for f in ["team", "profile", "boxscore", "play", "story", "schedule"]}
    return _latest_documents(feeds)


# -- game selection and arrival -------------------------------------------------


def games_before_cutoff(
    spark: SparkSession, landing_dir: str, as_of: dt.date = dt.date(2025, 1, 1)
) -> DataFrame:
    l = Landing(spark, landing_dir)
    box = latest_per_key(l.boxscores, "id")
    return games_before(distinct_manifest(l.manifest()), box, cutoff_of(as_of))


def complete_games(spark: SparkSession, landing_dir: str) -> DataFrame:
    l = Landing(spark, landing_dir)
    return incremental.complete_games(l.manifest(), l.boxscores, l.plays, l.stories, l.schedules)


def classify_players(spark: SparkSession, landing_dir: str) -> DataFrame:
    l = Landing(spark, landing_dir)
    box = latest_per_key(l.boxscores, "id")
    return merge.classify_players(appearing_players(box), merge.players_from_rosters(l.rosters))


def pending_dates(
    spark: SparkSession,
    landing_dir: str,
    mark: dt.date = dt.date(2025, 12, 20),
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    dates = incremental.pending_dates(spark, mark, as_of)
    return incremental.scheduled_on(dates, Landing(spark, landing_dir).schedules)


def fetch_plan(
    spark: SparkSession, landing_dir: str, mark: dt.date = dt.date(2025, 12, 1), as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """The feed documents that the next loads need and that have not landed yet."""
    return incremental.fetch_plan(Landing(spark, landing_dir), mark, as_of)


def late_documents(
    spark: SparkSession,
    landing_dir: str,
    run_finished: dt.datetime = dt.datetime(2025, 12, 2, 6, 0, tzinfo=dt.timezone.utc),
    mark: dt.date = dt.date(2025, 12, 1),
) -> DataFrame:
    l = Landing(spark, landing_dir)
    return incremental.late_documents(l.boxscores, l.plays, l.stories, run_finished, mark)


# -- reports --------------------------------------------------------------------


def game_scores(spark: SparkSession, landing_dir: str) -> DataFrame:
    st = _state(spark, landing_dir)
    return reports.game_scores(st.games, st.goals, st.skater_game_stats)


def team_records(spark: SparkSession, landing_dir: str) -> DataFrame:
    st = _state(spark, landing_dir)
    return reports.team_records(st.games, reports.game_scores(st.games, st.goals, st.skater_game_stats))


def goalie_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    return reports.goalie_summary(_state(spark, landing_dir).goalie_game_stats)


def player_game_log(spark: SparkSession, landing_dir: str) -> DataFrame:
    st = _state(spark, landing_dir)
    return reports.player_game_log(st.skater_game_stats, st.games, st.goals, st.assists)


def team_game_totals(spark: SparkSession, landing_dir: str) -> DataFrame:
    return reports.team_game_totals(_state(spark, landing_dir).skater_game_stats)


def player_team_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    st = _state(spark, landing_dir)
    return reports.player_team_history(st.skater_game_stats, st.goalie_game_stats, st.games)


def goalie_game_log(spark: SparkSession, landing_dir: str) -> DataFrame:
    st = _state(spark, landing_dir)
    return reports.goalie_game_log(st.goalie_game_stats, st.games)


def team_special_teams(spark: SparkSession, landing_dir: str) -> DataFrame:
    st = _state(spark, landing_dir)
    return reports.team_special_teams(st.games, st.goals, st.skater_game_stats)


def player_points_streaks(spark: SparkSession, landing_dir: str) -> DataFrame:
    return reports.player_points_streaks(player_game_log(spark, landing_dir))


def player_profile_at_game(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Everyone in a line-up as the profile known before the game described them."""
    st = _state(spark, landing_dir)
    profiles = Landing(spark, landing_dir).profiles
    return reports.player_profile_at_game(st.skater_game_stats, st.goalie_game_stats, st.games, profiles)


def stale_players(spark: SparkSession, landing_dir: str) -> DataFrame:
    return reports.stale_players(_state(spark, landing_dir).players, Landing(spark, landing_dir).profiles)


def scoring_pairs(spark: SparkSession, landing_dir: str) -> DataFrame:
    st = _state(spark, landing_dir)
    return goals.scoring_pairs(st.goals, st.assists)


def reconcile_goals(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Goals on which the latest story and the latest play document of a loaded game differ."""
    plays = _loaded_docs(spark, landing_dir, "play", slim=goals.goal_plays)
    return goals.reconcile_goals(_loaded_docs(spark, landing_dir, "story"), plays)


def scoring_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every goal of every game with the score it led to."""
    st = _state(spark, landing_dir)
    stories = _loaded_docs(spark, landing_dir, "story")
    return goals.scoring_summary(st.goals, st.games, st.skater_game_stats, st.players, stories)


def expected_goals(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every shot with its chance to score."""
    return chances.expected_goals(latest_per_key(chances.shot_plays(Landing(spark, landing_dir).plays), "game_id"))


def team_ratings(spark: SparkSession, landing_dir: str) -> DataFrame:
    """A rating per team and season, adjusted for the strength of the opponents."""
    st = _state(spark, landing_dir)
    return standings.team_ratings(st.games, reports.game_scores(st.games, st.goals, st.skater_game_stats))


def division_race(spark: SparkSession, landing_dir: str, season: str = "20252026") -> DataFrame:
    """Each team's expected points at the season's end and its chance of a playoff place."""
    l, st = Landing(spark, landing_dir), _state(spark, landing_dir)
    ids = l.manifest().where(F.col("season") == season).select("game_id").distinct()
    teams = [F.col(f"{side}Team.abbrev").alias(f"{side}_team_abbrev") for side in ("home", "away")]
    box = latest_per_key(l.boxscores.select("id", "seq", *teams), "id").withColumnRenamed("id", "game_id")
    scores = reports.game_scores(st.games, st.goals, st.skater_game_stats)
    return standings.division_race(st.teams, ids, st.games, scores, box)


def toi_quantiles(spark: SparkSession, landing_dir: str) -> DataFrame:
    st = _state(spark, landing_dir)
    return reports.toi_quantiles(st.skater_game_stats, st.players)


def approx_players_per_team(spark: SparkSession, landing_dir: str) -> DataFrame:
    return reports.approx_players_per_team(_state(spark, landing_dir).skater_game_stats)


def goal_type_labels(spark: SparkSession, landing_dir: str) -> DataFrame:
    return reports.goal_type_labels(_latest(spark, landing_dir).stories)


def toi_formats(spark: SparkSession, landing_dir: str) -> DataFrame:
    return reports.toi_formats(_latest(spark, landing_dir).box)


def dropped_credits(spark: SparkSession, landing_dir: str) -> DataFrame:
    st = _state(spark, landing_dir)
    return credits.dropped_credits(
        credits.play_credits(_loaded_docs(spark, landing_dir, "play", slim=credits.slim_play_docs)),
        st.skater_game_stats,
        st.goalie_game_stats,
    )


def profile_changes(spark: SparkSession, landing_dir: str) -> DataFrame:
    return reports.profile_changes(spark, Landing(spark, landing_dir).profiles)


def check_constraints(spark: SparkSession, landing_dir: str) -> DataFrame:
    st = _state(spark, landing_dir)
    return quality.check_constraints({table: getattr(st, table) for table in PRIMARY_KEYS})


# -- load jobs that write a warehouse --------------------------------------------


def load_teams(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Load teams into a fresh warehouse twice (the second run must change
    nothing) and return the stored table."""
    wh = new_warehouse(spark, "teams")
    l = Landing(spark, landing_dir)
    jobs.load_teams(wh, l)
    return jobs.load_teams(wh, l)


def load_rosters(spark: SparkSession, landing_dir: str) -> DataFrame:
    wh = new_warehouse(spark, "rosters")
    return jobs.load_rosters(wh, Landing(spark, landing_dir))


def backfill_games(spark: SparkSession, landing_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The games rows of a season backfill as of `as_of`, after loading teams
    and rosters into a fresh warehouse."""
    return load_season(Landing(spark, landing_dir), "backfill", as_of)[1]


def sync_players(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The players table after rosters and the backfill's profile sync."""
    wh, _ = load_season(Landing(spark, landing_dir), "sync")
    return wh.table("players")


def refresh_games(
    spark: SparkSession,
    landing_dir: str,
    mark: dt.date = dt.date(2025, 12, 1),
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """The games rows a refresh loads from a stored mark up to yesterday."""
    wh = new_warehouse(spark, "refresh")
    l = Landing(spark, landing_dir)
    jobs.load_teams(wh, l)
    jobs.load_rosters(wh, l)
    jobs.set_mark(wh, mark)
    return jobs.refresh_games(wh, l, as_of, mark)


def high_water_mark(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The progress mark after a backfill, a refresh and a refresh whose
    candidate mark is earlier: it only ever moves forward."""
    wh = new_warehouse(spark, "marks")
    l = Landing(spark, landing_dir)
    jobs.backfill_games(wh, l, dt.date(2025, 1, 1))
    jobs.refresh_games(wh, l, DEFAULT_AS_OF, dt.date(2024, 12, 30))
    jobs.refresh_games(wh, l, dt.date(2025, 6, 1), dt.date(2024, 12, 30))
    return wh.table("last_update")


def load_game_batch(
    spark: SparkSession, landing_dir: str, landed_before: dt.datetime = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)
) -> DataFrame:
    """Load every complete, valid game from the documents landed before a given
    instant, reload the same games from all documents, repeat the reload, and
    return the goals table: each game's goals are exactly its latest story's."""
    wh = new_warehouse(spark, "batches")
    l = Landing(spark, landing_dir)
    before = F.col("landed_at") < F.lit(landed_before.isoformat()).cast("timestamp")
    early = FeedDocs(l.boxscores.where(before), l.plays.where(before), l.stories.where(before))
    ids = early.boxscores.select(F.col("id").alias("game_id")).distinct()
    first = jobs.load_games(wh, l, wh.next_batch_id(), "initial", ids, source=early)
    loaded = first.select("game_id")
    jobs.reload_games(wh, l, loaded)
    jobs.reload_games(wh, l, loaded)
    return wh.table("goals").select(*columns("goals"))


def upsert_game_scores(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The games table after upserting derived scores plus one unknown game."""
    wh, _ = load_season(Landing(spark, landing_dir), "scores")
    scores = reports.game_scores(wh.table("games"), wh.table("goals"), wh.table("skater_game_stats"))
    extra = spark.createDataFrame([(1, 0, None)], "game_id bigint, home_score int, away_score int")
    return jobs.upsert_game_scores(wh, scores.unionByName(extra))


def load_and_refresh(
    landing: Landing, backfill_as_of: dt.date = dt.date(2025, 12, 2), as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """The whole cycle on an empty warehouse: teams, rosters, the season up to a day, then
    what has been played since. Returns the player summary with ids, from the stored tables."""
    wh, _ = load_season(landing, "cycle", backfill_as_of)
    jobs.refresh_games(wh, landing, as_of, wh.mark())
    return summary.player_summary_by_id(*_summary_tables(StoredTables(wh)))


def repair_late_games(
    spark: SparkSession, landing_dir: str, since: dt.datetime = dt.datetime(2025, 2, 2, 6, tzinfo=dt.timezone.utc)
) -> DataFrame:
    """Load the games played up to two days before an instant from what had landed by
    then, repair them with what has landed since, and return the repaired games with
    their numbers of goals before and after."""
    wh = new_warehouse(spark, "repair")
    jobs.backfill_games(wh, Landing(spark, landing_dir, before=since), since.date())
    first = wh.last_batch_id()
    repaired = jobs.repair_late_games(wh, Landing(spark, landing_dir), since)
    stored = wh.table("games", upto=first).select("game_id", F.lit(True).alias("stored"))
    before, after = (rows.groupBy("game_id").count() for rows in (wh.table("goals", upto=first), wh.table("goals")))
    counted = repaired.select("game_id", "game_date").join(stored, "game_id", "left")
    counted = counted.join(before.withColumnRenamed("count", "before"), "game_id", "left")
    counted = counted.join(after.withColumnRenamed("count", "after"), "game_id", "left")
    return counted.select(
        "game_id",
        "game_date",
        F.coalesce("stored", F.lit(False)).alias("was_loaded"),
        F.coalesce("before", F.lit(0)).cast("bigint").alias("goals_before"),
        F.coalesce("after", F.lit(0)).cast("bigint").alias("goals_after"),
    )


def goals_with_goalies(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The goals table after the goalies in net have been filled in from the plays."""
    l = Landing(spark, landing_dir)
    return jobs.fill_goalies(load_season(l, "goalies")[0], l).select(*columns("goals"))


def export_summary_csv(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Write the summary as CSV in summary order and read the files back."""
    wh = new_warehouse(spark, "export")
    ordered = summary.player_summary(*_summary_tables(_state(spark, landing_dir)))
    path = f"{wh.root}/exports/player_summary"
    export_csv(ordered, path)
    return read_csv(spark, path, SUMMARY_DDL)


def validate_feeds(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed documents breaking their feed's rules, written to quarantine."""
    wh = new_warehouse(spark, "validate")
    l = Landing(spark, landing_dir)
    feeds = {f: l.feed(f) for f in ["team", "roster", "profile", "boxscore", "story", "schedule"]}
    bad = quality.validate_feeds(feeds)
    batch = wh.next_batch_id()
    wh.write_batch(batch, "validate_feeds", rejects={"documents": bad})
    return wh.quarantine("documents", "feed string, seq bigint, doc_key string").drop("batch_id")
