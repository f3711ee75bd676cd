"""Token counts, anchors, languages and quality votes equal what their definitions give
when followed one item at a time, on texts made up for these tests."""

from __future__ import annotations

import os
import random
from collections import Counter
from math import exp, log

import numpy as np
import pyarrow as pa
import pytest

from puckflow.llm import language, latent, quality_vote, syncmers, token_counts

BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _texts(seed: int, n: int, letters: str = "abcde", longest: int = 40) -> list[str]:
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices(letters, k=draw.randrange(1, 7)))
    return ["".join(word() + draw.choice([" ", " ", "\n", "\n\n  "]) for _ in range(draw.randrange(1, longest))) for _ in range(n)]


def test_tokens_count_for_the_line_with_most_of_their_characters(spark):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(BPE)
    texts = [*_texts(1, 60), "a\n\n\n\nb", "x  \n  \n y", "é\n日本\n🙂🙂\n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {(r.doc_id, r.section): r.n_tokens for r in token_counts.section_token_counts(docs, BPE).collect()}
    want = Counter()
    for i, text in enumerate(texts):
        line_of = np.cumsum([0] + [c == "\n" for c in text])[: len(text)].tolist()
        want.update({(i, line): 0 for line in line_of})
        for start, end in whole.encode(text, add_special_tokens=False).offsets:
            shares = Counter(line_of[start:end])
            want[i, min(shares, key=lambda line: (-shares[line], line))] += 1
    assert got == dict(want)


def test_anchors_have_their_smallest_part_at_an_edge():
    for text in [*_texts(2, 20, "abcdefghijklmnop"), "ab" * 40, "a" * 50, "short"]:
        data = np.frombuffer(text.encode(), np.uint8)
        want = []
        for i in range(len(data) - syncmers.LENGTH + 1):
            own = data[i : i + syncmers.LENGTH]
            parts = [int(syncmers._rolling(own[k : k + syncmers.INNER])[0]) for k in range(syncmers.PARTS)]
            if min(parts) in (parts[0], parts[-1]):
                want.append(i)
        assert syncmers.anchors(data)[0].tolist() == want


def test_language_scores_follow_words_then_the_longest_known_grams(spark):
    known = [(i, text, "one") for i, text in enumerate(_texts(3, 30, "abcdef"))]
    known += [(100 + i, text, "two") for i, text in enumerate(_texts(4, 30, "defghi"))]
    asked = _texts(5, 60, "abcdefghij", 12)
    seen = {lang: [Counter() for _ in range(language.LONGEST_GRAM + 1)] for lang in ("one", "two")}
    for _, text, lang in known:
        for word in text.split():
            seen[lang][0][word] += 1
            for n in range(1, language.LONGEST_GRAM + 1):
                seen[lang][n].update(f"<{word}>"[k : k + n] for k in range(len(word) + 3 - n))

    def lead(n: int, term: str) -> float | None:
        """How much more a term speaks for the first language than for the second."""
        if not any(counts[n][term] for counts in seen.values()):
            return None
        one, two = (log((counts[n][term] or 0.5) / (1 + counts[n].total())) for counts in seen.values())
        return one - two

    def word_lead(word: str) -> float:
        if (own := lead(0, word)) is not None:
            return own
        for n in range(language.LONGEST_GRAM, 0, -1):
            found = [x for k in range(len(word) + 3 - n) if (x := lead(n, f"<{word}>"[k : k + n])) is not None]
            if found:
                return sum(found) / len(found)
        return 0.0

    docs = spark.createDataFrame(list(enumerate(asked)), "doc_id bigint, text string")
    examples = spark.createDataFrame(known, "doc_id bigint, text string, lang string")
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.predict_language(docs, examples).collect()}
    for i, text in enumerate(asked):
        leads = [word_lead(word) for word in text.split()]
        total = sum(leads) / len(leads) * min(len(leads), language.EVIDENCE)
        assert got[i] == ("one" if total >= 0 else "two", pytest.approx(1 / (1 + exp(-abs(total)))))


def test_votes_are_those_of_the_nearest_labelled_texts(spark):
    texts = _texts(6, 90, "abcdefgh")
    docs = spark.createDataFrame([(i, text, i % 3 % 2) for i, text in enumerate(texts)], "doc_id bigint, text string, quality int")
    got = {r.doc_id: r.score for r in quality_vote.score_quality(docs, docs.where("doc_id < 60")).collect()}
    counts = latent.term_counts(pa.array(texts))
    rarity, axes = latent.fit_axes(counts[:60], quality_vote.DIMENSIONS)
    vectors = latent.project(counts, rarity, axes).astype(float)
    for i, own in enumerate(vectors):
        near = sorted(((float(own @ vectors[k]), k % 3 % 2) for k in range(60)), reverse=True)[: quality_vote.NEIGHBOURS]
        weights = [max(alike, 0) ** quality_vote.SHARPNESS for alike, _ in near]
        assert got[i] == pytest.approx(sum(w * vote for w, (_, vote) in zip(weights, near)) / sum(weights), abs=1e-3)
