"""The stored tables that reports read.

A landing folder is loaded once: teams, rosters and the season backfill go into a
warehouse, and every report of the session reads the tables stored there. The
landing folder is only read again when its files have changed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from puckflow.plans import jobs
from puckflow.plans.dates import DEFAULT_AS_OF
from puckflow.plans.store import Warehouse, new_warehouse
from puckflow.schemas import TABLE_DDL
from puckflow.sources.landed import Landing


class StoredTables:
    """The current tables of a warehouse as attributes (`teams`, `players`, `games`, ...)."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLE_DDL:
            raise AttributeError(name)
        return self.warehouse.table(name)


_loaded: dict[tuple, Warehouse] = {}


def _version(landing: Landing) -> tuple:
    """Number and checksum of the landed files' names, sizes and times; no content is read."""
    files = landing.files()
    row = files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return tuple(row)


def load_season(landing: Landing, name: str, as_of: dt.date = DEFAULT_AS_OF) -> tuple[Warehouse, DataFrame]:
    """A new warehouse with teams, rosters and the backfill as of `as_of`, and the games loaded."""
    wh = new_warehouse(landing.spark, name)
    jobs.load_teams(wh, landing)
    jobs.load_rosters(wh, landing)
    return wh, jobs.backfill_games(wh, landing, as_of)


def stored_tables(landing: Landing, as_of: dt.date = DEFAULT_AS_OF) -> StoredTables:
    """The tables of a landing folder as of `as_of`, loaded when first asked for."""
    key = (landing.spark.sparkContext.applicationId, landing.root, as_of, _version(landing))
    if key not in _loaded or not _loaded[key].last_batch_id():
        _loaded[key] = load_season(landing, "season", as_of)[0]
    return StoredTables(_loaded[key])
