"""Load jobs that write the warehouse.

Each job is one warehouse batch: it stages the documents it loads, builds
every table from that staged snapshot, writes quarantine rows, tables and
marks, and commits last. Driver-side work is limited to small scalars read
from tiny aggregates (the next batch number, a stored mark, the first
rejected date); every row-level step runs on the executors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from puckflow.operators.credits import slim_play_docs
from puckflow.operators.goals import goal_plays, with_goalies
from puckflow.operators.latest import latest_per_key, newest_documents, newest_keys
from puckflow.operators.merge import (
    invalid_roster_entries,
    players_from_rosters,
    sync_players,
    team_is_valid,
    teams_from_documents,
    upsert_replace,
    upsert_update,
)
from puckflow.plans.incremental import (
    landed_since,
    marks_frame,
    next_mark,
    pending_dates,
    scheduled_games,
    scheduled_on,
)
from puckflow.plans.loading import (
    FeedDocs,
    GameDocs,
    appearing_players,
    build_game_tables,
    classify_candidates,
    dated_before,
    named_profiles,
    profile_updates,
)
from puckflow.plans.dates import backfill_mark, cutoff_of
from puckflow.plans.store import Warehouse
from puckflow.schemas import FEED_DDL, columns
from puckflow.sources.landed import Landing, distinct_manifest

GAME_UPDATE = "game_update"


def load_teams(wh: Warehouse, landing: Landing) -> DataFrame:
    """Upsert the latest valid document per abbreviation into teams; invalid
    documents go to quarantine. Rerunning on the same documents changes nothing."""
    docs = landing.teams
    batch = wh.next_batch_id()
    source = teams_from_documents(docs)
    teams = upsert_update(wh.table("teams"), source, ["team_abbrev"], columns("teams")[1:])
    wh.write_batch(
        batch,
        "load_teams",
        snapshots={"teams": teams},
        rejects={"team_docs": docs.where(~team_is_valid()).dropDuplicates(["seq"])},
    )
    return wh.table("teams")


def load_rosters(wh: Warehouse, landing: Landing) -> DataFrame:
    """Replace or insert the players of the rosters (last written entry wins);
    invalid roster entries go to quarantine."""
    docs = landing.rosters
    batch = wh.next_batch_id()
    players = upsert_replace(wh.table("players"), players_from_rosters(docs), ["player_id"])
    wh.write_batch(
        batch,
        "load_rosters",
        snapshots={"players": players},
        rejects={"roster_entries": invalid_roster_entries(docs)},
    )
    return wh.table("players")


def stage_boxscores(wh: Warehouse, batch: int, boxscores: DataFrame, game_ids: DataFrame) -> DataFrame:
    """The winning box scores of the given games, written once for the batch."""
    ids = game_ids.select(F.col("game_id").alias("id"))
    return stage_latest(wh, "boxscore", batch, boxscores, "id", ids, FEED_DDL["boxscore"])


def stage_latest(wh: Warehouse, name: str, batch: int, docs: DataFrame, key: str, only: DataFrame, ddl=None) -> DataFrame:
    """The winning documents of the given keys, written once for the batch. Which they are
    is written first, so that the documents need not be shuffled to find them."""
    newest = wh.stage(f"{name}_newest", batch, newest_keys(docs, key, only))
    return wh.stage(name, batch, newest_documents(docs, key, newest), ddl)


def load_games(
    wh: Warehouse,
    landing: Landing,
    batch: int,
    kind: str,
    candidates: DataFrame,
    source: FeedDocs | None = None,
    box_latest: DataFrame | None = None,
    marks: DataFrame | None = None,
    extra_rejects: dict[str, DataFrame] | None = None,
    withdraw: bool = False,
) -> DataFrame:
    """Load the loadable candidates as one batch: five game tables, players
    synced from profiles, rejected games quarantined, optional marks. Returns
    the games rows this batch wrote.

    `source` holds the documents to load from (all landed ones by default);
    `box_latest` may pass the winning box scores of a superset of the candidates,
    already staged by this batch. Games that cannot be loaded keep the rows they have,
    or lose them with `withdraw`.
    """
    src = source or FeedDocs(landing.boxscores, landing.plays, landing.stories)
    ids = candidates.select("game_id").distinct()
    box = box_latest if box_latest is not None else stage_boxscores(wh, batch, src.boxscores, ids)
    status = classify_candidates(ids, box, src.plays, src.stories)
    status = wh.stage("game_status", batch, status, "game_id bigint, loadable boolean, reason string")
    loaded = status.where(F.col("loadable")).select("game_id")
    docs = GameDocs(
        box.join(loaded.withColumnRenamed("game_id", "id"), "id", "left_semi"),
        stage_latest(wh, "play", batch, slim_play_docs(src.plays), "game_id", loaded),
        stage_latest(wh, "story", batch, src.stories, "game_id", loaded, FEED_DDL["story"]),
    )
    tables = build_game_tables(docs)
    profiles = stage_latest(wh, "profile", batch, named_profiles(landing.profiles), "player_id", appearing_players(docs.box))
    players = sync_players(wh.table("players"), profile_updates(profiles))
    rejects = {"games": status.where(~F.col("loadable"))}
    rejects.update(extra_rejects or {})
    facts = dict(tables.items())
    if withdraw:
        gone = rejects["games"].select("game_id", F.lit(True).alias("withdrawn"))
        facts["games"] = facts["games"].unionByName(gone, allowMissingColumns=True)
    wh.write_batch(
        batch,
        kind,
        facts=facts,
        snapshots={"players": players},
        marks=marks,
        rejects=rejects,
    )
    return wh.batch_rows("games", batch).select(*columns("games"))


def backfill_games(wh: Warehouse, landing: Landing, as_of: dt.date) -> DataFrame:
    """Load every manifest game dated before the cutoff (as_of - 1 day), then set
    the game_update mark to the day before the cutoff, never lowering it."""
    batch = wh.next_batch_id()
    box = stage_boxscores(wh, batch, landing.boxscores, distinct_manifest(landing.manifest()))
    candidates = dated_before(box, cutoff_of(as_of))
    mark = next_mark(wh.mark(GAME_UPDATE), backfill_mark(as_of))
    return load_games(
        wh,
        landing,
        batch,
        "backfill",
        candidates,
        box_latest=box,
        marks=marks_frame(wh.spark, GAME_UPDATE, mark),
    )


def set_mark(wh: Warehouse, last_date: dt.date, update_type: str = GAME_UPDATE) -> None:
    """Record a progress mark as its own batch (it still never decreases)."""
    wh.write_batch(wh.next_batch_id(), "set_mark", marks=marks_frame(wh.spark, update_type, last_date))


def refresh_games(wh: Warehouse, landing: Landing, as_of: dt.date, default_mark: dt.date) -> DataFrame:
    """Load the games scheduled on the pending dates (after the stored mark up
    to yesterday), then move the mark to the last processed date.

    A pending date without any schedule document is rejected: only the dates
    before the first rejected one are processed. Returns the games rows this
    run loaded.
    """
    spark = wh.spark
    batch = wh.next_batch_id()
    old = wh.mark(GAME_UPDATE) or default_mark
    dates = pending_dates(spark, old, as_of)
    per_date = wh.stage(
        "pending_dates", batch, scheduled_on(dates, landing.schedules),
        "pending_date date, documents bigint, scheduled_games bigint",
    )
    first_rejected = per_date.where(F.col("documents") == 0).agg(F.min("pending_date")).first()[0]
    last_wanted = as_of - dt.timedelta(days=1)
    last_done = last_wanted if first_rejected is None else first_rejected - dt.timedelta(days=1)
    done = per_date.where(F.col("pending_date") <= F.lit(last_done)).select("pending_date")
    candidates = scheduled_games(done, landing.schedules)
    mark = next_mark(old, last_done if last_done > old else None)
    rejected_dates = per_date.where(F.col("documents") == 0).select("pending_date")
    return load_games(
        wh,
        landing,
        batch,
        "refresh",
        candidates,
        marks=marks_frame(spark, GAME_UPDATE, mark),
        extra_rejects={"dates": rejected_dates},
    )


def reload_games(wh: Warehouse, landing: Landing, game_ids: DataFrame, kind: str = "reload") -> DataFrame:
    """Load the given games from their latest documents, with no date test."""
    return load_games(wh, landing, wh.next_batch_id(), kind, game_ids.select("game_id"))


def repair_late_games(wh: Warehouse, landing: Landing, since: dt.datetime) -> DataFrame:
    """Reload the manifest games up to the stored mark of which a document has landed
    since a given instant (with its time zone). Games that cannot be loaded go to
    quarantine and keep their rows; the mark stays. Returns the games rows loaded."""
    batch = wh.next_batch_id()
    late = landed_since(landing, since).join(distinct_manifest(landing.manifest()), "game_id", "left_semi")
    box = stage_boxscores(wh, batch, landing.boxscores, late)
    mark = wh.mark(GAME_UPDATE)
    candidates = dated_before(box, mark + dt.timedelta(days=1)) if mark else box.select(F.col("id").alias("game_id")).where("false")
    return load_games(wh, landing, batch, "repair", candidates, box_latest=box)


def fill_goalies(wh: Warehouse, landing: Landing) -> DataFrame:
    """Write the goals table again with the goalie in net at each goal, as the games'
    latest play documents name them. Returns the goals table."""
    games = wh.table("games")
    plays = latest_per_key(goal_plays(landing.plays), "game_id", only=games.select("game_id"))
    goals = with_goalies(wh.table("goals"), plays).select(*columns("goals"))
    wh.write_batch(wh.next_batch_id(), "fill_goalies", facts={"goals": goals, "games": games})
    return wh.table("goals")


def upsert_game_scores(wh: Warehouse, scores: DataFrame) -> DataFrame:
    """Set home_score and away_score of the given games (nulls included), keeping
    every other column; unknown games are inserted with only their scores.
    Returns the whole games table after the upsert."""
    batch = wh.next_batch_id()
    source = scores.select("game_id", "home_score", "away_score").dropDuplicates(["game_id"])
    games = upsert_update(wh.table("games"), source, ["game_id"], ["home_score", "away_score"])
    wh.write_batch(batch, "upsert_scores", facts={"games": games.select(*columns("games"))})
    return wh.table("games")
