"""Document quality by a vote of the most similar labelled documents.

A bounded sample of labelled documents is turned into latent vectors (see
`latent`) and sent to every task. Each document is compared with all of them by
exact cosine products, a block of documents at a time, and the labels of its
nearest neighbours count by their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from puckflow.llm import latent
from puckflow.llm.hashing import keyed_texts, slices

MOST_LABELLED = 3000
DIMENSIONS = 48
NEIGHBOURS = 15
SHARPNESS = 8


def _labelled_counts(docs: DataFrame, labels: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Term counts and labels of at most `most` labelled documents, drawn by a hash of the id."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                counts = np.minimum(latent.term_counts(part.column("text")), 65535).astype("<u2")
                yield pa.record_batch(
                    [part.column("id"), part.column("label"), pa.array([x.tobytes() for x in counts])],
                    names=["id", "label", "counts"],
                )

    drawn = F.broadcast(labels.orderBy(F.xxhash64("id"), "id", "label").limit(most))
    rows = docs.join(drawn, "id").mapInArrow(count, "id bigint, label int, counts binary").toArrow()
    order = np.argsort(rows.column("id").to_numpy(), kind="stable")
    blobs = b"".join(rows.column("counts").to_pylist())
    counts = np.frombuffer(blobs, "<u2").reshape(-1, latent.TERMS)[order].astype(np.float32)
    return counts, rows.column("label").to_numpy()[order].astype(np.float32)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    most_labelled: int = MOST_LABELLED,
    whole_rows: bool = False,
) -> DataFrame:
    """Score the whole text of every row of `docs`; returns `id_col`, or with
    `whole_rows` all columns as the struct `row`, and `score` from 0 to 1, higher where
    label 1 is likelier.

    `labels` holds ids and labels (0 or 1; null ones are ignored) of those rows of
    `docs` to learn from; at most `most_labelled` of them are used. The score depends
    on the text alone. A text like no labelled one, such as a null or empty text,
    gets the share of label 1 among the labelled documents, or 0.5 without any.
    Repeated rows are scored as often as they occur; other columns are ignored.
    """
    texts = keyed_texts(docs, id_col, text_col, whole_rows)
    kinds = StructType(texts.schema.fields[:1]).add("score", "double")
    names = kinds.names
    key = F.col(id_col).cast("bigint").alias("id")
    known = labels.select(key, F.col(label_col).cast("int").alias("label"))
    counts, votes = _labelled_counts(docs.select(key, F.col(text_col).alias("text")), known.dropna().distinct(), most_labelled)
    usual = float(votes.mean()) if len(votes) else 0.5
    if len(votes):
        rarity, axes = latent.fit_axes(counts, min(DIMENSIONS, len(votes)))
        model = (rarity, axes, latent.project(counts, rarity, axes).T.copy(), votes)
    else:
        model = None
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text__", 1 << 20):
                result = np.full(part.num_rows, usual)
                if shared.value is not None:
                    rarity, axes, vectors, votes = shared.value
                    alike = latent.project(latent.term_counts(part.column("text__")), rarity, axes) @ vectors
                    k = min(NEIGHBOURS, len(votes))
                    near = np.argpartition(-alike, k - 1, axis=1)[:, :k]
                    weight = np.maximum(np.take_along_axis(alike, near, axis=1), 0).astype(float) ** SHARPNESS
                    total = weight.sum(axis=1)
                    some = total > 0
                    result[some] = (weight * votes[near]).sum(axis=1)[some] / total[some]
                yield pa.record_batch([part.column(0), pa.array(np.clip(result, 0, 1))], names=names)

    return texts.mapInArrow(score, kinds)
