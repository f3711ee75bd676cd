"""Writing results as CSV.

The summary is exported as CSV part files written in parallel by the
executors: a header row per file with named columns, no index column, comma
separated, text kept byte for byte (no trimming), fields with commas, quotes or line breaks quoted with inner quotes
doubled, nulls as empty fields, UTF-8. The rows are globally sorted before the
write, so concatenating the part files in file-name order keeps the order.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_EMPTY = "\x00"  # what a quoted empty field reads as before it becomes an empty text


def export_csv(df: DataFrame, path: str, order=None) -> None:
    """Write `df` as CSV part files under `path`, sorted by `order` if given.
    The folder must not exist yet; nothing is overwritten."""
    out = df.orderBy(*order) if order is not None else df
    out.write.options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Read CSV part files written by `export_csv` back with declared types; an empty
    field is null, a quoted one an empty text."""
    opts = _CSV_OPTIONS | {"emptyValue": _EMPTY, "multiLine": "true"}
    rows = spark.read.schema(ddl).options(**opts).csv(path)
    texts = [f.name for f in rows.schema if f.dataType == StringType()]
    return rows.withColumns({c: F.when(F.col(c) == _EMPTY, "").otherwise(F.col(c)) for c in texts})


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate data: the one the session names for
    checkpoints (spark.checkpoint.dir), else its warehouse folder."""
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.conf.get("spark.sql.warehouse.dir")
    return d.rstrip("/")


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write `df` once as Parquet under a new folder in the shared folder and
    read it back: the rows are computed once, their values (generated ids
    included) are fixed, and the lineage is cut."""
    path = f"{shared_dir(spark)}/puckflow/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
