"""Language of a text by word frequencies, backing off to character n-grams.

A word seen in training counts with its log frequency in each language. A word
not seen counts by its character n-grams: by those of the greatest length, from
5 down to 1, of which any was seen.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from puckflow.llm.hashing import keyed_texts, slices

DOCS_PER_LANGUAGE = 1500
LONGEST_GRAM = 5
MOST_CACHED = 300_000
#: Words whose evidence is taken as independent; more words do not raise a score further.
EVIDENCE = 8
UNKNOWN = "und"
_WORD = re.compile(r"[^\W\d_]+")


def words(text: str) -> list[str]:
    """The runs of letters of a text, in lower case."""
    found = _WORD.findall(text.lower())
    if "".join(found).isalpha():
        return found
    # The pattern also lets signs such as a half or a raised two pass.
    return "".join(c if c.isalpha() else " " for c in " ".join(found)).split()


def grams(word: str, n: int) -> list[str]:
    """The n-grams of a word with its start and end marked."""
    marked = f"<{word}>"
    return [marked[i : i + n] for i in range(len(marked) - n + 1)]


def fit_terms(docs: DataFrame, per_language: int) -> pa.Table:
    """A table (length, term, lang, n): how often words (length 0) and n-grams occur
    in each language, from about `per_language` documents each, drawn by a hash of the
    id. The number of texts bounds the table."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                seen = Counter()
                for lang, text in zip(part.column("lang").to_pylist(), part.column("text").to_pylist()):
                    seen.update((lang, word) for word in words(text))
                terms = Counter({(0, word, lang): n for (lang, word), n in seen.items()})
                for (lang, word), n in seen.items():
                    for length in range(1, LONGEST_GRAM + 1):
                        for gram in grams(word, length):
                            terms[length, gram, lang] += n
                if terms:
                    columns = [*zip(*terms), list(terms.values())]
                    kinds = [pa.int32(), pa.string(), pa.string(), pa.int64()]
                    yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    names = ["length", "term", "lang", "n"]
    sizes = docs.groupBy("lang").agg((F.lit(float(per_language)) / F.count("*")).alias("share"))
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / float(1 << 20)
    # One row per language: the draw takes place where the texts are read.
    drawn = docs.join(F.broadcast(sizes), "lang").where(draw < F.col("share")).select("lang", "text")
    counts = drawn.mapInArrow(count, "length int, term string, lang string, n bigint")
    return counts.groupBy("length", "term", "lang").agg(F.sum("n").alias("n")).toArrow()


class LanguageModel:
    """How much each word speaks for each language, as a matrix with a row per term."""

    def __init__(self, table: pa.Table):
        size, n = (table.column(c).to_numpy().astype(int) for c in ("length", "n"))
        # Columns are coded, so that a worker makes each text once, not once per row.
        terms, langs = (table.column(c).combine_chunks().dictionary_encode() for c in ("term", "lang"))
        self.languages = sorted(langs.dictionary.to_pylist())
        place = {lang: i for i, lang in enumerate(self.languages)}
        lang = np.array([place[x] for x in langs.dictionary.to_pylist()], int)[langs.indices.to_numpy()]
        different, rows = np.unique(terms.indices.to_numpy() * (LONGEST_GRAM + 1) + size, return_inverse=True)
        lengths, texts = different % (LONGEST_GRAM + 1), terms.dictionary.to_pylist()
        self.terms: list[dict[str, int]] = [{} for _ in range(LONGEST_GRAM + 1)]
        for row, (text, length) in enumerate(zip((different // (LONGEST_GRAM + 1)).tolist(), lengths.tolist())):
            self.terms[length][texts[text]] = row
        total = np.ones((LONGEST_GRAM + 1, len(place)))
        np.add.at(total, (size, lang), n)
        known = np.log(0.5 / total)[lengths]
        known[rows, lang] = np.log(n / total[size, lang])
        # Only differences between languages matter; centred, they can be averaged.
        self.known = known - known.mean(axis=1, keepdims=True) if place else known
        self.forget()

    def forget(self) -> None:
        """Drop the evidence of words not seen in training."""
        self.places, self.evidence = Places(self.terms[0]), self.known
        self.places.next = len(self.known)

    def back_off(self, unseen: list[str]) -> np.ndarray:
        """Evidence of unseen words: the mean of their longest known n-grams."""
        found, sizes = [], []
        for word in unseen:
            for n in range(LONGEST_GRAM, 0, -1):
                places = [i for i in map(self.terms[n].get, grams(word, n)) if i is not None]
                if places:
                    break
            found += places
            sizes.append(len(places))
        return _sums(self.known, found, sizes) / np.maximum(sizes, 1)[:, None]

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability, as far as EVIDENCE words tell."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        found, sizes = [], []
        for text in texts:
            own = words(text or "")
            found.append(np.fromiter(map(self.places.__getitem__, own), np.int64, len(own)))
            sizes.append(len(own))
        if self.places.unseen:
            self.evidence = np.concatenate([self.evidence, self.back_off(self.places.unseen)])
            self.places.unseen = []
        total = _sums(self.evidence, np.concatenate(found), sizes)
        total *= (np.minimum(sizes, EVIDENCE) / np.maximum(sizes, 1))[:, None]
        chance = np.exp(total - total.max(axis=1, keepdims=True))
        score = np.where(np.array(sizes) > 0, chance.max(axis=1) / chance.sum(axis=1), 0.0)
        langs = [self.languages[i] if n else UNKNOWN for i, n in zip(chance.argmax(axis=1), sizes)]
        if len(self.evidence) - len(self.known) > MOST_CACHED:
            self.forget()
        return langs, score


class Fitted:
    """Counted terms as sent to the executors; each Python worker makes its model once."""

    def __init__(self, table: pa.Table):
        self.table = table

    @cached_property
    def model(self) -> LanguageModel:
        return LanguageModel(self.table)


class Places(dict):
    """Row of each word in the evidence; new words get the next rows and are noted in `unseen`."""

    def __init__(self, known: dict[str, int]):
        super().__init__(known)
        self.next, self.unseen = 0, []

    def __missing__(self, word: str) -> int:
        self[word] = place = self.next
        self.next += 1
        self.unseen.append(word)
        return place


def _sums(evidence: np.ndarray, places: list[int] | np.ndarray, sizes: list[int]) -> np.ndarray:
    """Sums of evidence over groups of `sizes` consecutive places."""
    group, places = np.repeat(np.arange(len(sizes)), sizes), np.asarray(places, np.int64)
    columns = [np.bincount(group, column[places], minlength=len(sizes)) for column in evidence.T]
    return np.stack(columns, axis=1).astype(float)


def predict_language(
    docs: DataFrame,
    examples: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    per_language: int = DOCS_PER_LANGUAGE,
    whole_rows: bool = False,
) -> DataFrame:
    """Predict the language of the whole text of every row of `docs`; returns
    `id_col`, or with `whole_rows` all columns as the struct `row`, `lang_pred` and
    `score` from 0 to 1.

    `examples` holds texts with their languages (rows where either is null are
    ignored), of which about `per_language` each are used. A null text and one
    without letters are "und" with score 0, as is every text if there are no
    examples. On a tie the first language in alphabetical order wins. Repeated
    rows are predicted as often as they occur; other columns are ignored.
    """
    known = examples.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")
    ).dropna()
    shared = docs.sparkSession.sparkContext.broadcast(Fitted(fit_terms(known, per_language)))

    texts = keyed_texts(docs, id_col, text_col, whole_rows)
    kinds = StructType(texts.schema.fields[:1]).add("lang_pred", "string").add("score", "double")
    names = kinds.names

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value.model
        for batch in batches:
            for part in slices(batch, "text__"):
                lang, score = model.predict(part.column("text__").to_pylist())
                columns = [part.column(0), pa.array(lang, pa.string()), pa.array(score, pa.float64())]
                yield pa.record_batch(columns, names=names)

    return texts.mapInArrow(predict, kinds)
