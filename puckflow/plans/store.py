"""The warehouse: Parquet tables written in atomic, repeatable batches.

Layout under one root folder:

    <table>/batch_id=<n>/attempt=<a>/   rows a batch wrote (facts: the batch's
                                        games; dimensions: a full snapshot;
                                        marks: new marks)
    quarantine/<name>/batch_id=<n>/attempt=<a>/   rejected input of the batch
    _staging/<name>/batch_id=<n>/attempt=<a>/     what a batch loaded from
    _commits/                one small file per committed batch

A batch writes every table first and its commit record last, naming the
attempt that wrote it; readers only see committed (batch, attempt) pairs, so
a batch that fails half way stays invisible and a retry under the same
number writes a fresh attempt beside the leftovers. Facts are read as "each
game's newest committed batch", so reloading a game replaces its whole row
set and repeating a batch changes nothing. Nothing is ever overwritten or
deleted: every write goes to a new folder.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from puckflow.schemas import PRIMARY_KEYS, TABLE_DDL
from puckflow.sources.sinks import shared_dir

FACT_TABLES = ["games", "goals", "assists", "skater_game_stats", "goalie_game_stats"]
SNAPSHOT_TABLES = ["teams", "players"]
COMMITS_DDL = "batch_id bigint, attempt string, table_name string, kind string, committed_at timestamp"
WRITERS = 4  # tables of a batch written at the same time
PARTS = ", batch_id bigint, attempt string"

# Stored schemas: the table schemas, with game_id kept on assists so that a
# reloaded game's assists can be replaced with the game, and a mark on games that
# a batch takes out of all tables.
STORED_DDL = dict(TABLE_DDL)
STORED_DDL["games"] = TABLE_DDL["games"] + ", withdrawn boolean"
STORED_DDL["assists"] = TABLE_DDL["assists"] + ", game_id bigint"


def new_attempt() -> str:
    """A fresh name for one attempt at writing a batch."""
    return uuid.uuid4().hex


def new_warehouse(spark: SparkSession, name: str) -> "Warehouse":
    """A fresh, empty warehouse in a new folder under the session's shared folder."""
    return Warehouse(spark, f"{shared_dir(spark)}/puckflow/{name}-{uuid.uuid4().hex}")


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- reading -------------------------------------------------------------

    def _read(self, path: str, ddl: str) -> DataFrame:
        try:
            return self.spark.read.schema(ddl).parquet(path)
        except AnalysisException as e:
            if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
                return self.spark.createDataFrame([], ddl)
            raise

    def commits(self) -> DataFrame:
        return self._read(f"{self.root}/_commits", COMMITS_DDL)

    def _committed_batches(self, table: str, upto: int | None = None) -> DataFrame:
        """(batch_id, attempt) of every committed write of a table, up to a batch if given."""
        commits = self.commits().where(F.col("table_name") == table)
        if upto is not None:
            commits = commits.where(F.col("batch_id") <= upto)
        return commits.select("batch_id", "attempt").distinct()

    def _committed_rows(self, table: str, ddl: str, upto: int | None = None) -> DataFrame:
        stored = self._read(f"{self.root}/{table}", ddl + PARTS)
        return stored.join(self._committed_batches(table, upto), ["batch_id", "attempt"], "left_semi").drop("attempt")

    def _all_batches(self, table: str, upto: int | None = None) -> DataFrame:
        return self._committed_rows(table, STORED_DDL[table], upto)

    def batch_rows(self, table: str, batch_id: int) -> DataFrame:
        """The committed rows one batch wrote to a table."""
        return self._present(self._all_batches(table).where(F.col("batch_id") == batch_id).drop("batch_id"))

    @staticmethod
    def _present(rows: DataFrame) -> DataFrame:
        """The rows without games that have been withdrawn."""
        return rows.where("withdrawn is null").drop("withdrawn") if "withdrawn" in rows.columns else rows

    def last_batch_id(self) -> int:
        row = self.commits().agg(F.max("batch_id")).first()
        return int(row[0]) if row and row[0] is not None else 0

    def next_batch_id(self) -> int:
        return self.last_batch_id() + 1

    def game_batches(self, table: str = "games", upto: int | None = None) -> DataFrame:
        """(game_id, batch_id): per game, the newest committed batch that wrote
        both the game's games row and the given table. A batch that rewrote only
        games rows (a score upsert) leaves the game's other facts where they were."""
        listed = self._all_batches("games", upto).select("game_id", "batch_id")
        wrote = listed.join(self._committed_batches(table, upto).select("batch_id"), "batch_id", "left_semi")
        return wrote.groupBy("game_id").agg(F.max("batch_id").alias("batch_id"))

    def table(self, name: str, upto: int | None = None) -> DataFrame:
        """The current rows of a stored table; a table of games may also be read as it
        was after batch `upto`."""
        if name in FACT_TABLES:
            written = self._committed_batches(name, upto).limit(2).collect()
            if len(written) == 1:  # nothing has been reloaded yet
                return self._present(self._read(self._part(name, *written[0]), STORED_DDL[name]))
            rows = self._all_batches(name, upto)
            current = rows.join(self.game_batches(name, upto), ["game_id", "batch_id"], "left_semi")
            return self._present(current.select(*[c for c in rows.columns if c != "batch_id"]))
        if name in SNAPSHOT_TABLES:
            return self.snapshot(name, STORED_DDL[name])
        if name == "last_update":
            marks = self._all_batches("last_update")
            return marks.groupBy("update_type").agg(F.max("last_date").alias("last_date"))
        raise KeyError(name)

    def mark(self, update_type: str = "game_update"):
        """The stored progress date of an update type, or None."""
        row = self.table("last_update").where(F.col("update_type") == update_type).first()
        return row["last_date"] if row else None

    def keyed_table(self, name: str, ddl: str) -> DataFrame:
        """Rows of a per-game table kept by `write_keyed`: for every game, the
        rows of the newest committed batch that rewrote it (possibly none)."""
        versions = self._committed_rows(f"{name}__games", "game_id bigint")
        versions = versions.join(self._committed_batches(name).select("batch_id"), "batch_id", "left_semi")
        newest = versions.groupBy("game_id").agg(F.max("batch_id").alias("batch_id"))
        rows = self._committed_rows(name, ddl)
        return rows.join(newest, ["game_id", "batch_id"], "left_semi").drop("batch_id")

    def write_keyed(self, name: str, batch_id: int, games: DataFrame, rows: DataFrame, kind: str) -> None:
        """Replace the rows of the given games in a per-game table as one batch."""
        attempt = new_attempt()
        self.write_part(f"{name}__games", batch_id, games.select("game_id").distinct(), attempt)
        self.write_part(name, batch_id, rows, attempt)
        self.commit(batch_id, attempt, [f"{name}__games", name], kind)

    def snapshot(self, name: str, ddl: str) -> DataFrame:
        """The newest committed full snapshot of a table."""
        latest = self._committed_batches(name).orderBy(F.desc("batch_id")).first()
        if latest is None:
            return self.spark.createDataFrame([], ddl)
        return self._read(self._part(name, latest.batch_id, latest.attempt), ddl)

    def write_snapshot(self, name: str, batch_id: int, df: DataFrame, kind: str) -> None:
        attempt = new_attempt()
        self.write_part(name, batch_id, df, attempt)
        self.commit(batch_id, attempt, [name], kind)

    def quarantine(self, name: str, ddl: str) -> DataFrame:
        """Committed quarantine rows of every batch, with the batch number."""
        return self._committed_rows(f"quarantine/{name}", ddl)

    # -- writing -------------------------------------------------------------

    def _part(self, table: str, batch_id: int, attempt: str) -> str:
        return f"{self.root}/{table}/batch_id={batch_id}/attempt={attempt}"

    def write_part(self, table: str, batch_id: int, df: DataFrame, attempt: str) -> None:
        df.write.parquet(self._part(table, batch_id, attempt))

    def stage(self, name: str, batch_id: int, df: DataFrame, ddl=None) -> DataFrame:
        """Write input rows for a batch and read them back, so every table of the
        batch is built from one fixed snapshot and the lineage is cut."""
        path = f"{self.root}/_staging/{name}/batch_id={batch_id}/attempt={new_attempt()}"
        df.write.parquet(path)
        return self.spark.read.schema(ddl if ddl is not None else df.schema).parquet(path)

    def commit(self, batch_id: int, attempt: str, tables: list[str], kind: str) -> None:
        """Record the batch as committed for the given tables (one small file)."""
        rows = [(batch_id, attempt, t, kind) for t in tables]
        df = self.spark.createDataFrame(rows, "batch_id bigint, attempt string, table_name string, kind string")
        df = df.withColumn("committed_at", F.current_timestamp())
        df.coalesce(1).write.mode("append").parquet(f"{self.root}/_commits")

    def write_batch(
        self,
        batch_id: int,
        kind: str,
        facts: dict[str, DataFrame] | None = None,
        snapshots: dict[str, DataFrame] | None = None,
        marks: DataFrame | None = None,
        rejects: dict[str, DataFrame] | None = None,
    ) -> None:
        """Write the parts of one batch, several at a time, and commit them together."""
        attempt = new_attempt()
        parts = {f"quarantine/{name}": df for name, df in (rejects or {}).items()} | (facts or {})
        # Snapshots are sorted by key, so that a lookup skips what cannot hold it.
        parts |= {name: df.orderBy(*PRIMARY_KEYS[name]) for name, df in (snapshots or {}).items()}
        if marks is not None:
            parts["last_update"] = marks
        with ThreadPoolExecutor(WRITERS) as pool:
            for written in [pool.submit(self.write_part, name, batch_id, df, attempt) for name, df in parts.items()]:
                written.result()
        self.commit(batch_id, attempt, list(parts), kind)
