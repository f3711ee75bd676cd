"""From raw documents to packed training sequences, in four stages.

Each stage is a function of (spark, docs, folder) and works on the documents
that the one before it kept; `folder` holds the tables it learns from. `run`
writes every stage's documents to the session's shared folder before the next
one reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from puckflow.llm import language, quality_vote, runs, shingle_join
from puckflow.sources.sinks import materialize

#: Languages are rejected as unclear below this score. Of held-out texts in one of four
#: languages 0.1 % score less, of texts that mix the four word by word about 64 %.
CLEAR_LANGUAGE = 0.9
#: The column that numbers the rows within a stage.
ROW = "row_in_stage"


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that most resemble labelled documents of good quality."""
    scores = quality_vote.score_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"), whole_rows=True)
    return scores.where(F.col("score") >= runs.KEEP_QUALITY).select("row.*")


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text is clearly in one of the languages of the corpus; all
    documents if it has no texts with known languages to learn from."""
    # Texts without an id can be learned from as well.
    examples = docs.withColumn("doc_id", F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64("text")))
    if examples.select("text", "lang").dropna().isEmpty():
        return docs
    found = language.predict_language(docs, examples, whole_rows=True)
    return found.where(F.col("score") >= CLEAR_LANGUAGE).select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of every group of near duplicates; one
    without an id only if none has one."""
    # Ids may be null or repeated, so rows are numbered, and written once to fix the numbers.
    docs = materialize(spark, docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")
    groups = shingle_join.near_duplicate_groups(docs, id_col=ROW).join(docs.select(ROW, "doc_id"), ROW)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW))[ROW]
    return docs.join(groups.groupBy("component_id").agg(first.alias(ROW)), ROW, "left_semi").drop(ROW)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return runs.place_pieces(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("language ID", known_language),
    ("n-gram Jaccard join", one_of_each_group),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the documents of `folder` through all stages."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
