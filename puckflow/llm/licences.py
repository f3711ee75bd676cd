"""Licence texts and notices in documents, by Dice similarity to templates over word pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from puckflow.llm.licence_templates import TEMPLATES
from puckflow.sources.sinks import materialize

#: Positions are stretched so that every template is this long.
_LENGTH = 1_000_000
#: A text is compared over the template's length and, for added words, a quarter more.
_REACH = (1.0, 1.25)


def notice_templates(spark: SparkSession) -> DataFrame:
    """Licence texts and usual notices as rows (licence, template)."""
    return spark.createDataFrame(TEMPLATES, "licence string, template string")


def _words(text: Column) -> Column:
    """Lower-case words; everything but letters and digits separates them."""
    plain = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")
    return F.array_remove(F.split(plain, " "), "")


def _pairs(words: Column) -> Column:
    """The pairs of neighbouring words, in order. The words are bound first, so that they are
    not cut anew for every pair."""
    def pairs(w: Column) -> Column:
        most = F.greatest(F.size(w) - 1, F.lit(0))
        return F.zip_with(F.slice(w, 1, most), F.slice(w, 2, most), lambda a, b: F.concat_ws(" ", a, b))

    return F.transform(F.array(words), pairs)[0]


def _known(templates: DataFrame, least: float) -> DataFrame:
    """Templates with their different pairs, those with a number in them, and `rare`: so many of
    the longest pairs that a similar text has at least one of them."""
    known = templates.select("licence", _pairs(_words(F.col("template"))).alias("all")).distinct()
    known = known.withColumn("known", F.array_distinct("all")).where(F.size("known") > 0)
    by_length = F.transform("known", lambda p: F.struct((-F.length(p)).alias("k"), p.alias("p")))
    # Of m pairs a similar text has at least m * least / (2 - least).
    missing = F.floor(F.size("known") * (1 - least / (2 - least)) + 1e-9).cast("int")
    return known.select(
        F.xxhash64("licence", "known").alias("template"), "licence", "known", F.size("all").alias("length"),
        F.filter("known", lambda p: p.rlike(r"\p{N}")).alias("numbers"),
        F.slice(F.sort_array(by_length), 1, missing + 1)["p"].alias("rare"),
    )


def _likely_places(texts: DataFrame, known: DataFrame, least: float) -> DataFrame:
    """(row, template, start, end): stretches of texts between pairs of a template that may be
    similar to it. Of stretches of one template that overlap the most similar is kept."""
    size = F.size("known")
    wanted = known.select("template", "length", size.alias("size"), F.explode("known").alias("pair"))
    found = texts.select("row", F.posexplode(_pairs(F.col("words"))).alias("at", "pair")).join(F.broadcast(wanted), "pair")
    # A text with too few of a template's pairs is too short for it, or another text.
    whole = Window.partitionBy("row", "template")
    found = found.withColumn("hits", F.count("*").over(whole)).where(F.col("hits") * (2 - least) >= F.col("size") * least - 1e-9)
    found = found.withColumn("place", F.floor(F.col("at").cast("bigint") * _LENGTH / F.col("length")))
    ahead = [whole.orderBy("place").rangeBetween(0, int(_LENGTH * reach) - 1) for reach in _REACH]
    found = found.select("*", *[F.collect_list(F.struct("at", "pair")).over(w).alias(f"ahead_{i}") for i, w in enumerate(ahead)])

    def stretch(hits: Column) -> Column:
        end, shared = F.array_max(hits["at"]), F.size(F.array_distinct(hits["pair"]))
        others = end - F.col("at") + 1 - F.size(hits)
        return F.struct((2.0 * shared / (F.col("size") + shared + others)).alias("similarity"), (end + 1).alias("end"))

    best = F.greatest(*[stretch(F.col(f"ahead_{i}")) for i in range(len(_REACH))])
    found = found.select("row", "template", "place", F.col("at").alias("start"), best.alias("best")).where(F.col("best.similarity") >= least)
    rank = F.struct("best.similarity", (-F.col("start")).alias("first"))
    around = whole.orderBy("place").rangeBetween(1 - _LENGTH, _LENGTH - 1)
    found = found.withColumn("rank", rank).withColumn("top", F.max(rank).over(around)).where("rank = top")
    return found.select("row", "template", "start", F.col("best.end").alias("end"))


def scan_licences(
    docs: DataFrame, templates: DataFrame, least: float = 0.8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Find the passages of documents that resemble licence texts or notices, wherever they
    begin and end.

    A passage's similarity to a template is twice the number of different word pairs found
    in both, divided by the number of different pairs of each added up. As no more pairs can
    be shared than the shorter one has, a template only meets texts that are long enough.
    A passage runs from one shared pair to the last one within the template's length or a
    quarter more, so a changed text that barely reaches `least` at a better end may be missed.
    All numbers of a template, such as its version, must be in the passage. Where passages
    overlap, the one that shares most pairs with its template counts, so that a text is not
    also reported as a relative of its licence. `templates` has rows (licence, template) and
    must be small enough to send to every task; those of fewer than two words match nothing.

    Returns a row per document and licence found: `id_col`, `licence`, `similarity` (the
    greatest), `notice` (the words of the passage that has it, the first in alphabetical
    order on a tie) and `times` (how many passages match). Null and empty texts have no
    rows. Repeated documents count as one with repeated notices. Other columns are ignored.
    """
    spark = docs.sparkSession
    known = _known(templates, least)
    rare = sorted({pair for row in known.select("rare").collect() for pair in row.rare})
    texts = docs.select(F.col(id_col).alias("id"), _words(F.col(text_col)).alias("words")).where("words is not null")
    # Most texts have none of these pairs and end here; the others are numbered and kept.
    texts = texts.where(F.arrays_overlap(_pairs(F.col("words")), F.lit(rare).cast("array<string>")))
    texts = materialize(spark, texts.withColumn("row", F.monotonically_increasing_id()), "licences")

    places = _likely_places(texts.select("row", "words"), known, least)
    places = places.join(F.broadcast(known.select("template", "licence", "known", "numbers")), "template").join(texts, "row")
    passage = F.slice("words", F.col("start") + 1, F.col("end") - F.col("start") + 1)
    found = places.select("id", "row", "licence", "known", "numbers", "start", "end", passage.alias("passage"))
    found = found.withColumn("pairs", F.array_distinct(_pairs(F.col("passage")))).withColumn("shared", F.size(F.array_intersect("pairs", "known")))
    found = found.withColumn("similarity", 2.0 * F.col("shared") / (F.size("pairs") + F.size("known")))
    found = found.where((F.col("similarity") >= least) & (F.size(F.array_except("numbers", "pairs")) == 0))

    notice = F.array_join("passage", " ").alias("notice")
    rank = F.struct(-F.col("shared"), -F.col("similarity"), "licence", "start", "end", "similarity", notice)
    ranked = found.groupBy("id", "row").agg(F.sort_array(F.collect_list(rank)).alias("ranked"))
    apart = lambda a, b: (a["end"] < b["start"]) | (b["end"] < a["start"])
    kept = F.aggregate(
        "ranked", F.slice("ranked", 1, 0), lambda done, p: F.when(F.forall(done, lambda q: apart(p, q)), F.array_append(done, p)).otherwise(done)
    )
    each = ranked.select("id", F.explode(kept).alias("p")).select("id", "p.licence", "p.similarity", "p.notice")
    best = each.groupBy("id", "licence").agg(
        F.max("similarity").alias("similarity"),
        F.min(F.struct(-F.col("similarity"), F.col("notice")))["notice"].alias("notice"),
        F.count("*").alias("times"),
    )
    return best.withColumnRenamed("id", id_col)
