"""Readers for landed feed documents.

A landing folder holds one Parquet table per feed (`team_docs`, `roster_docs`,
`profile_docs`, `boxscore_docs`, `play_docs`, `story_docs`, `schedule_docs`)
plus the game-id work list `manifest_entries`. Each row is one landed
document, nested as the feed sent it, with its landing order `seq` and landing
time `landed_at`. Schemas are declared, so a missing field reads as null and
only the referenced columns are scanned.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from puckflow.schemas import FEED_TABLES, MANIFEST_DDL, feed_schema


class Landing:
    """Typed access to the landed tables under one folder."""

    def __init__(self, spark: SparkSession, root: str, before: dt.datetime | None = None):
        """With `before`, an instant with its time zone, the folder is read as it was
        then: documents that landed later are left out."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.before = before

    def path(self, table: str) -> str:
        return f"{self.root}/{table}.parquet"

    def feed(self, feed: str) -> DataFrame:
        """All landed documents of one feed (team, roster, profile, boxscore,
        play, story or schedule)."""
        docs = self.documents(feed)
        if self.before is None:
            return docs
        return docs.where(F.col("landed_at") < F.lit(self.before.isoformat()).cast("timestamp"))

    def documents(self, feed: str) -> DataFrame:
        return self.spark.read.schema(feed_schema(feed)).parquet(self.path(FEED_TABLES[feed]))

    def files(self) -> DataFrame:
        """Path, length and modification time of every landed file; contents are not read."""
        names = ",".join([*FEED_TABLES.values(), "manifest_entries"])
        reader = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true")
        return reader.load(f"{self.root}/{{{names}}}.parquet").select("path", "length", "modificationTime")

    def manifest(self) -> DataFrame:
        """The raw game-id work list, repeats included."""
        return self.spark.read.schema(MANIFEST_DDL).parquet(self.path("manifest_entries"))

    @property
    def teams(self) -> DataFrame:
        return self.feed("team")

    @property
    def rosters(self) -> DataFrame:
        return self.feed("roster")

    @property
    def profiles(self) -> DataFrame:
        return self.feed("profile")

    @property
    def boxscores(self) -> DataFrame:
        return self.feed("boxscore")

    @property
    def plays(self) -> DataFrame:
        return self.feed("play")

    @property
    def stories(self) -> DataFrame:
        return self.feed("story")

    @property
    def schedules(self) -> DataFrame:
        return self.feed("schedule")


def distinct_manifest(manifest: DataFrame) -> DataFrame:
    """The work list reduced to one row per game id (game_id, season).

    Repeated entries of one id are copies, so any one of them stands for all.
    """
    return manifest.groupBy("game_id").agg(F.min("season").alias("season"))


def read_id_manifest_json(spark: SparkSession, path: str) -> DataFrame:
    """Read work lists stored as JSON arrays of game ids, one array per file, as rows
    (season, game_id), repeats included. The season is that of a folder `season=...` or
    else the eight digits in the file's name.

    The JSON reader would treat a top-level array of numbers as a corrupt
    record, so each file is read whole as text and parsed with `from_json`.
    """
    files = spark.read.text(path, wholetext=True)
    season = F.col("season").cast("string") if "season" in files.columns else F.regexp_extract("_metadata.file_name", "([0-9]{8})", 1)
    files = files.select(F.nullif(season, F.lit("")).alias("season"), F.from_json("value", "array<bigint>").alias("ids"))
    return files.select("season", F.explode("ids").alias("game_id")).where("game_id is not null")
