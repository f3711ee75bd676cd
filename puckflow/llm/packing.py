"""Packing documents into training sequences of one length with little padding.

Documents are encoded and cut into pieces of the sequence length and a rest.
Whole pieces fill sequences of their own. The rests are counted by length in
units of 16 tokens, a plan for these counts is made once (see `cutting_stock`),
and every rest finds its sequence from its rank among the rests of its length.
Ranks come from counts per partition, so no task sees all pieces of a common
length. Rounding up to units costs about 1 % of padding and keeps the plan's
linear program at 64 rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from puckflow.llm import cutting_stock
from puckflow.llm.subword import encoder
from puckflow.sources.sinks import materialize


def cut_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 1024,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode documents, end each with `end_id` and cut it every `capacity` tokens.

    Returns a row per piece: `id_col`, `start` (the document's tokens before it),
    `length`, `doc_tokens` (of the whole document) and `ids`, the piece's token
    ids as little-endian unsigned 32-bit numbers. A null text counts as empty and
    is one piece holding `end_id`. Repeated rows are cut as often as they occur.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file)
        end, step = np.array([end_id], "<u4").tobytes(), 4 * capacity
        for batch in batches:
            rows, size = [], 0
            for key, text in zip(batch.column(0), batch.column(1)):
                ids = b"".join([*(found.tobytes() for _, found in encode(text.as_py() or "")), end])
                for at in range(0, len(ids), step):
                    piece = ids[at : at + step]
                    rows.append((key.as_py(), at // 4, len(piece) // 4, len(ids) // 4, piece))
                    size += len(piece)
                if size > 1 << 24:
                    yield _pieces(rows)
                    rows, size = [], 0
            if rows:
                yield _pieces(rows)

    out = f"{id_col} bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    names = out.replace(",", "").split()[::2]

    def _pieces(rows: list) -> pa.RecordBatch:
        kinds = [pa.int64()] * 4 + [pa.binary()]
        return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return docs.select(F.col(id_col).cast("bigint"), F.col(text_col)).mapInArrow(cut, out)


def pack_pieces(pieces: DataFrame, capacity: int = 1024, unit: int = 16) -> DataFrame:
    """Place pieces (`length` from 1 to `capacity`, a multiple of `unit`) in sequences.

    Returns the pieces' columns with `sequence_id` and `offset`, their place in
    that sequence. Pieces of a sequence follow each other without gaps from 0;
    only its end may need padding. Needs the session's shared folder. Columns
    other than `length` are carried along, so drop large ones first.
    """
    spark, kept = pieces.sparkSession, pieces.columns
    numbered = materialize(spark, pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    numbered = numbered.withColumn("_part", F.shiftright("_row", 33))
    numbered = numbered.withColumn("_units", F.ceil(F.col("length") / unit))
    room = capacity // unit
    whole, rests = numbered.where(F.col("_units") >= room), numbered.where(F.col("_units") < room)
    per_part = rests.groupBy("_part", "_units").count()
    counts = {r["_units"]: r["n"] for r in rests.groupBy("_units").agg(F.count("*").alias("n")).collect()}

    placed, sequences, first_rank = [], 0, dict.fromkeys(counts, 0)
    for times, content in cutting_stock.plan(counts, room):
        for units, n in content.items():
            placed.append((units, first_rank[units], n, sequences))
            first_rank[units] += times * n
        sequences += times
    table = spark.sparkContext.broadcast(np.array(sorted(placed), np.int64).reshape(-1, 4))

    earlier = Window.partitionBy("_units").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = per_part.select("_part", "_units", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_part", "_units").orderBy("_row")) - 1
    ranked = rests.withColumn("_within", within).join(before, ["_part", "_units"])
    ranked = ranked.select(*kept, "_row", "_units", (F.col("_before") + F.col("_within")).alias("_rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units, first, each, sequence = table.value.T
        # One search over (length, first rank) finds each piece's entry in the plan.
        entries = units * (1 << 48) + first
        for batch in batches:
            size, rank = (batch.column(c).to_numpy() for c in ("_units", "_rank"))
            k = np.searchsorted(entries, size * (1 << 48) + rank, "right") - 1
            columns = [batch.column(c) for c in [*kept, "_row"]]
            yield pa.record_batch(
                [*columns, pa.array(sequence[k] + (rank - first[k]) // each[k])],
                names=[*kept, "_row", "sequence_id"],
            )

    fields = [*pieces.schema.fields, StructField("_row", LongType()), StructField("sequence_id", LongType())]
    shared = ranked.mapInArrow(place, StructType(fields))
    in_front = Window.partitionBy("sequence_id").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    shared = shared.withColumn("offset", F.coalesce(F.sum("length").over(in_front), F.lit(0)))
    alone = whole.withColumn("sequence_id", F.col("_row") + sequences).withColumn("offset", F.lit(0).cast("bigint"))
    columns = [*kept, "sequence_id", "offset"]
    return shared.select(columns).union(alone.select(columns))
