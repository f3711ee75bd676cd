"""Tokens per section of a document, from one encoding of the whole document.

Sections encoded one by one get other tokens at their edges than the whole
document has. Here every document is encoded once, and the character spans of
its tokens are joined to the spans of its sections.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from puckflow.llm.subword import encoder


def line_spans(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each line, with the line break that ends it."""
    ends = np.cumsum([len(x) + 1 for x in text.split("\n")], dtype=np.int64)
    ends[-1] -= 1
    if len(ends) > 1 and ends[-1] == ends[-2] or not text:
        ends = ends[:-1]
    return np.concatenate([[0], ends[:-1]]).astype(np.int64)[: len(ends)], ends


def owners(tokens: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The section that each token (start, end) counts for, or -1.

    Sections are in order and do not overlap. A token counts for the section that
    holds most of its characters, for the earlier one if two hold as many.
    """
    first = np.searchsorted(ends, tokens[:, 0], "right")
    after = np.searchsorted(starts, tokens[:, 1], "left")
    best, most = np.full(len(tokens), -1), np.zeros(len(tokens), np.int64)
    for step in range(int((after - first).max(initial=0))):
        some = np.flatnonzero(first + step < after)
        k = first[some] + step
        shared = np.minimum(tokens[some, 1], ends[k]) - np.maximum(tokens[some, 0], starts[k])
        more = shared > most[some]
        best[some[more]], most[some[more]] = k[more], shared[more]
    return best


def section_token_counts(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    sections_col: str | None = None,
) -> DataFrame:
    """Count the tokens of every section of every document.

    `sections_col` names an array of structs (start, end) in characters, in order
    and without overlap; without it, and where it is null, the sections are the
    text's lines. Returns a row per section: `id_col`, `section` (from 0),
    `start`, `end`, `n_tokens` and `doc_tokens` (of the whole text). A token that
    crosses a boundary counts for the section with most of its characters, the
    earlier one on a tie; tokens outside all sections count in `doc_tokens` only.
    A text without sections, such as a null or empty one, has one row with nulls
    for the section and 0 tokens in it. Repeated rows are counted as often as
    they occur; other columns are ignored.
    """
    names = [id_col, "section", "start", "end", "n_tokens", "doc_tokens"]

    def measure(encode, text: str, spans) -> list[tuple]:
        if spans is None:
            starts, ends = line_spans(text)
        else:
            starts, ends = (np.array([x[side] for x in spans], np.int64) for side in ("start", "end"))
        counts, total, at = np.zeros(len(starts), np.int64), 0, 0
        for block, ids in encode(text):
            own = owners(at + encode.spans(block, ids), starts, ends)
            counts += np.bincount(own[own >= 0], minlength=len(counts))
            total, at = total + len(ids), at + len(block)
        if not len(starts):
            return [(None, None, None, 0, total)]
        return list(zip(range(len(starts)), starts.tolist(), ends.tolist(), counts.tolist(), [total] * len(starts)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file)
        for batch in batches:
            rows = []
            for i, (key, text, spans) in enumerate(zip(*batch.columns)):
                rows += [(key.as_py(), *x) for x in measure(encode, text.as_py() or "", spans.as_py())]
                if len(rows) > 50_000 or i + 1 == batch.num_rows:
                    yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)], names=names)
                    rows = []

    spans = F.col(sections_col) if sections_col else F.lit(None).cast("array<struct<start:bigint,end:bigint>>")
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"), spans.alias("spans"))
    return rows.mapInArrow(count, ", ".join(f"{x} bigint" for x in names))
