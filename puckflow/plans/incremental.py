"""Incremental loading: progress marks, pending dates and document arrival.

The progress mark is the last game date a load has finished. A refresh works
on the dates after it up to yesterday; the set of dates is generated with
`sequence` on the executors, joined to the schedule documents, and never
looped over on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from puckflow.functions import iso_date
from puckflow.operators.flatten import lineup_players
from puckflow.operators.latest import latest_per_key
from puckflow.plans.loading import valid_boxscore
from puckflow.sources.landed import Landing
from puckflow.sources.sinks import materialize


def pending_dates(spark: SparkSession, mark: dt.date, as_of: dt.date) -> DataFrame:
    """One row per date from mark + 1 day to as_of - 1 day inclusive; empty when
    the mark is at or after yesterday."""
    lo = F.lit(mark + dt.timedelta(days=1))
    hi = F.lit(as_of - dt.timedelta(days=1))
    days = F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<date>"))
    return spark.range(1).select(F.explode(days).alias("pending_date"))


def scheduled_on(dates: DataFrame, schedule_docs: DataFrame) -> DataFrame:
    """(pending_date, documents, scheduled_games) for every pending date:
    schedule documents of that date with a games list, and the distinct game
    ids they list (0 when none)."""
    docs = schedule_docs.where(F.col("games").isNotNull()).select(
        iso_date("schedule_date").alias("pending_date"), "seq", "games"
    )
    docs = docs.join(dates, "pending_date", "left_semi")
    per_doc = docs.groupBy("pending_date").agg(F.count_distinct("seq").alias("documents"))
    ids = docs.select("pending_date", F.explode("games.id").alias("game_id")).where(
        F.col("game_id").isNotNull()
    )
    per_game = ids.groupBy("pending_date").agg(F.count_distinct("game_id").alias("scheduled_games"))
    j = dates.join(per_doc, "pending_date", "left").join(per_game, "pending_date", "left")
    return j.select(
        "pending_date",
        F.coalesce("documents", F.lit(0)).cast("bigint").alias("documents"),
        F.coalesce("scheduled_games", F.lit(0)).cast("bigint").alias("scheduled_games"),
    )


def scheduled_games(dates: DataFrame, schedule_docs: DataFrame) -> DataFrame:
    """(game_id) listed on the given dates by any schedule document, any type or state."""
    docs = schedule_docs.where(F.col("games").isNotNull()).select(
        iso_date("schedule_date").alias("pending_date"), F.explode("games.id").alias("game_id")
    )
    docs = docs.join(dates, "pending_date", "left_semi")
    return docs.where(F.col("game_id").isNotNull()).select("game_id").distinct()


def next_mark(old, candidate):
    """A mark never moves backwards."""
    if old is None:
        return candidate
    if candidate is None:
        return old
    return max(old, candidate)


def marks_frame(spark: SparkSession, update_type: str, last_date: dt.date) -> DataFrame:
    return spark.createDataFrame([(update_type, last_date)], "update_type string, last_date date")


def high_water_mark(marks: DataFrame) -> DataFrame:
    """(update_type, last_date): the greatest date any committed run set."""
    return marks.groupBy("update_type").agg(F.max("last_date").alias("last_date"))


def complete_games(
    manifest: DataFrame,
    boxscores: DataFrame,
    plays: DataFrame,
    stories: DataFrame,
    schedules: DataFrame,
) -> DataFrame:
    """For every known game id: which of its box score, play and story documents
    have landed, and whether all three have."""
    sched_ids = schedules.where(F.col("games").isNotNull()).select(
        F.explode("games.id").alias("game_id")
    )
    known = (
        manifest.select("game_id")
        .union(boxscores.select(F.col("id").alias("game_id")))
        .union(plays.select("game_id"))
        .union(stories.select("game_id"))
        .union(sched_ids)
        .where(F.col("game_id").isNotNull())
        .distinct()
    )

    def flag(df: DataFrame, key: str, name: str) -> DataFrame:
        return df.select(F.col(key).alias("game_id")).distinct().withColumn(name, F.lit(True))

    j = (
        known.join(flag(boxscores, "id", "has_boxscore"), "game_id", "left")
        .join(flag(plays, "game_id", "has_plays"), "game_id", "left")
        .join(flag(stories, "game_id", "has_story"), "game_id", "left")
    )
    cols = ["has_boxscore", "has_plays", "has_story"]
    out = j.select("game_id", *[F.coalesce(c, F.lit(False)).alias(c) for c in cols])
    return out.withColumn("complete", F.col("has_boxscore") & F.col("has_plays") & F.col("has_story"))


def landed_since(landing: Landing, since: dt.datetime) -> DataFrame:
    """(game_id) of every game with a box score, play or story document landed at or
    after an instant."""
    late = F.col("landed_at") >= F.lit(since.isoformat()).cast("timestamp")
    ids = landing.boxscores.where(late).select(F.col("id").alias("game_id"))
    for docs in (landing.plays, landing.stories):
        ids = ids.union(docs.where(late).select("game_id"))
    return ids.distinct()


def late_documents(
    boxscores: DataFrame,
    plays: DataFrame,
    stories: DataFrame,
    run_finished: dt.datetime,
    mark: dt.date,
) -> DataFrame:
    """Games whose documents landed after a run that had already marked their
    date done, so a refresh starting from that mark never picks them up.

    The game date is the gameDate of the game's latest box score;
    `run_finished` must carry its time zone.
    """
    when = F.lit(run_finished.isoformat()).cast("timestamp")
    dated = latest_per_key(boxscores.select("id", "seq", "gameDate"), "id").select(
        F.col("id").alias("game_id"), iso_date("gameDate").alias("game_date")
    )
    dated = dated.where(F.col("game_date") <= F.lit(mark))
    landed = (
        boxscores.select(F.col("id").alias("game_id"), "seq", "landed_at", F.lit("boxscore").alias("feed"))
        .union(plays.select("game_id", "seq", "landed_at", F.lit("play").alias("feed")))
        .union(stories.select("game_id", "seq", "landed_at", F.lit("story").alias("feed")))
        .where(F.col("landed_at") > when)
    )
    late = landed.join(dated, "game_id")
    return late.groupBy("game_id", "game_date").agg(
        F.count_distinct("feed", "seq").alias("late_documents"),
        F.max("landed_at").alias("last_landed_at"),
    )


def fetch_plan(landing: Landing, mark: dt.date, as_of: dt.date) -> DataFrame:
    """(feed, doc_key, reason): the documents that loads up to `as_of` still need, with
    'missing' where the feed has no such document and 'invalid' where it has no usable one.

    Asked for are the schedules of the dates after the mark, the box score, plays and story
    of every known game dated before `as_of` or undated, and profiles of everyone in their
    line-ups. A game without a dated box score has the last date whose schedule lists it.
    """
    spark, day = landing.spark, F.lit(as_of)
    schedules = landing.schedules.select(iso_date("schedule_date").alias("pending_date"), "games")
    per_date = schedules.groupBy("pending_date").agg(F.max(F.col("games").isNotNull()).alias("usable"))
    dates = pending_dates(spark, mark, as_of).join(per_date, "pending_date", "left")

    listed = schedules.select(F.explode("games.id").alias("game_id"), "pending_date")
    known = landing.manifest().select("game_id", F.lit(None).cast("date").alias("pending_date")).union(listed)
    known = known.where("game_id is not null").groupBy("game_id").agg(F.max("pending_date").alias("listed"))
    box = latest_per_key(landing.boxscores, "id")
    state = box.select(F.col("id").alias("game_id"), iso_date("gameDate").alias("dated"), valid_boxscore().alias("usable"))
    game_date = F.coalesce("dated", "listed")
    due = known.join(state, "game_id", "left").where(game_date.isNull() | (game_date < day)).select("game_id", "usable")
    due = materialize(spark, due, "due")

    lineups = lineup_players(box).join(due.where("usable"), "game_id", "left_semi").select("player_id").distinct()
    named = F.col("firstName.default").isNotNull() & F.col("lastName.default").isNotNull()
    profiles = landing.profiles.groupBy("player_id").agg(F.max(named).alias("usable"))

    def wanted(feed: str, found: DataFrame, key: str) -> DataFrame:
        reason = F.when(F.col("usable").isNull(), "missing").otherwise("invalid")
        rows = found.where(~F.coalesce("usable", F.lit(False)))
        return rows.select(F.lit(feed).alias("feed"), F.col(key).cast("string").alias("doc_key"), reason.alias("reason"))

    plan = wanted("schedule", dates, "pending_date").union(wanted("boxscore", due, "game_id"))
    for feed in ("play", "story"):
        absent = due.join(landing.feed(feed).select("game_id"), "game_id", "left_anti")
        plan = plan.union(wanted(feed, absent.withColumn("usable", F.lit(None).cast("boolean")), "game_id"))
    return plan.union(wanted("profile", lineups.join(profiles, "player_id", "left"), "player_id"))
