"""Ready-to-run jobs over a folder of document tables (documents, labels, pages,
embeddings), each a function of (spark, folder)."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from puckflow.llm import (
    cover_codes,
    hamming_search,
    language,
    licences,
    merge_dropout,
    packing,
    page_text,
    quality_vote,
    repeated_passages,
    shingle_join,
    syncmers,
    token_counts,
)
from puckflow.llm.totals import with_totals

#: Documents that score less are rejected.
KEEP_QUALITY = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out() -> Column:
    """One in five documents, by their id; models never learn from them."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document."""
    docs = _table(spark, folder, "documents")
    found = language.predict_language(docs, docs.where(~_held_out()))
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return shingle_join.near_duplicate_groups(_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1024 tokens."""
    return place_pieces(_table(spark, folder, "documents"))


def place_pieces(docs: DataFrame) -> DataFrame:
    """Encode, cut and pack documents; ids are told by their checksum only."""
    pieces = packing.cut_documents(docs, _tokenizer("byte_bpe_50k.json"))
    pieces = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.pack_pieces(pieces)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document."""
    docs, labels = (_table(spark, folder, x) for x in ("documents", "labels"))
    scored = quality_vote.score_quality(docs, labels.where(~_held_out()))
    accepted = (F.col("score") >= KEEP_QUALITY).cast("int").alias("predicted")
    return scored.select("doc_id", _held_out().alias("held_out"), "score", accepted)


def line_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document, from one encoding of each document."""
    return token_counts.section_token_counts(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))


def merge_dropout_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in pieces chosen with merge dropout, decoded again to show
    that nothing was lost."""
    model = _tokenizer("piece_bpe_32k.model")
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return merge_dropout.encode_documents(docs, model, seed=1, check=True)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of a copy with its last quarter replaced."""
    found = syncmers.compare_with_edits(_table(spark, folder, "documents"))
    digest = F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256")
    return found.select(
        "doc_id", "n_chars", digest, "fingerprint", "edited_fingerprint", "positions", "edited_positions",
        "near_edited", "near_next",
    )


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that documents name, with the notice that names them."""
    return licences.scan_licences(_table(spark, folder, "documents"), licences.notice_templates(spark))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors nearest to each hundredth one, by the signs of their components."""
    vectors = _table(spark, folder, "embeddings")
    bits = max(vectors.agg(F.max(F.size("embedding"))).first()[0] or 0, 1)
    codes = vectors.select("vec_id", hamming_search.sign_code("embedding", bits).alias("code"))
    return hamming_search.nearest_codes(codes, codes.where(F.col("vec_id") % 100 == 0), bits=bits)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return page_text.extract_pages(_table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("bigint"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 50 words or more that an earlier one has too."""
    found = repeated_passages.remove_repeats(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector as a code of 16 bytes, with its error and that of all vectors of its label."""
    found, books = cover_codes.compress_vectors(_table(spark, folder, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    code = F.concat_ws("", F.transform("codes", lambda entry: F.lower(F.lpad(F.hex(entry), 2, "0"))))
    found = found.select("vec_id", code.alias("code"), "error", "label")
    found = with_totals(found, ["label"], {"label_error": (F.sum, "error")}, ["vec_id"])
    return found.drop("label").withColumn("codebooks_sha256", F.lit(digest))
