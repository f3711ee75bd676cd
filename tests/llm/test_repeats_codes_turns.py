"""Repeated passages, vector codes and conversation repair against brute force, on
small rows made up for these tests."""

from __future__ import annotations

import heapq
import math
import random
import re

import numpy as np
import pytest

from puckflow.llm import cover_codes, repeated_passages, turn_repair


def _without_repeats(texts: dict, least: int) -> dict:
    words = {k: re.findall(r"[^\x20\x09-\x0D]+", t or "") for k, t in texts.items()}
    first, found = {}, {}
    for k in sorted(words):
        for i in range(len(words[k]) - least + 1):
            first.setdefault(tuple(words[k][i : i + least]), k)
    for k, own in words.items():
        gone = set()
        for i in range(len(own) - least + 1):
            if first[tuple(own[i : i + least])] < k:
                gone.update(range(i, i + least))
        found[k] = (len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone))
    return found


@pytest.mark.parametrize("least, letters", [(2, "abc"), (5, "ab"), (7, "abcdefghijkl"), (12, "Aa")])
def test_repeats_equal_brute_force(spark, least, letters):
    draw = random.Random(least)
    some = lambda n: [draw.choice(letters) for _ in range(n)]
    shared = [some(draw.randrange(4, 40)) for _ in range(5)]
    texts = {}
    for i in range(70):
        parts = [draw.choice(shared) if draw.random() < 0.6 else some(draw.randrange(1, 12)) for _ in range(draw.randrange(7))]
        texts[i * 3] = draw.choice(" \n\t").join(w for part in parts for w in part)
    texts |= {500: None, 501: "", 502: "x" * 5000 + "   " + "y"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    found = repeated_passages.remove_repeats(docs, least).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found} == _without_repeats(texts, least)
    assert all(r.n_removed == sum(p.end - p.start for p in r.passages) for r in found)


def test_repeats_in_long_texts_and_odd_rows(spark):
    draw = random.Random(1)
    some = lambda n: " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(n))
    passage, tail = some(80), some(60)
    rows = [(1, f"{some(30_000)} {passage} {some(900)}"), (2, f"{some(5)} {passage} {some(5)}"), (2, tail), (2, tail), (None, tail), (None, passage)]
    docs = spark.createDataFrame([(*r, 1, "z") for r in rows], "doc_id bigint, text string, seed int, id string")
    found = sorted((r.doc_id or 9, r.n_words, r.n_removed) for r in repeated_passages.remove_repeats(docs).collect())
    assert found == [(1, 30_980, 0), (2, 60, 0), (2, 60, 0), (2, 90, 80), (9, 60, 60), (9, 80, 80)]
    assert repeated_passages.remove_repeats(docs.where("false")).count() == 0


def _codes(vectors: dict, parts: int, entries: int, rounds: int):
    """Lloyd's algorithm in plain Python."""
    width = len(next(iter(vectors.values()))) // parts
    cut = {k: [tuple(math.floor(256 * x) for x in v[p * width : (p + 1) * width]) for p in range(parts)] for k, v in vectors.items()}
    books = [[cut[k][p] for k in sorted(cut)[:entries]] for p in range(parts)]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    near = lambda p, x: min(range(len(books[p])), key=lambda i: (apart(x, books[p][i]), i))
    for _ in range(rounds):
        for p in range(parts):
            own = {}
            for v in cut.values():
                own.setdefault(near(p, v[p]), []).append(v[p])
            books[p] = [tuple(sum(c) // len(own[i]) for c in zip(*own[i])) if i in own else e for i, e in enumerate(books[p])]
    codes = {k: [near(p, v[p]) for p in range(parts)] for k, v in cut.items()}
    return {k: (c, sum(apart(cut[k][p], books[p][i]) for p, i in enumerate(c))) for k, c in codes.items()}, books


def test_vector_codes_equal_brute_force(spark):
    draw = random.Random(2)
    vectors = {i: [draw.gauss(draw.choice([-1, 0, 2]), 0.1) for _ in range(6)] for i in range(400)}
    vectors |= {i: vectors[3] for i in range(400, 460)}  # one very common vector, also among the first entries
    vectors[4] = vectors[3]
    bad = [(900, None, 1), (901, [1.0, None] * 3, 1), (902, [math.nan] * 6, 1), (903, [math.inf] * 6, 1), (904, [], 1), (905, [1.0], 1)]
    rows = [(k, v, k % 3 or None) for k, v in vectors.items()]
    table = spark.createDataFrame(rows + bad, "vec_id bigint, embedding array<double>, label int")
    found, books = cover_codes.compress_vectors(table, parts=3, entries=20)
    expected, expected_books = _codes(vectors, 3, 20, 2)
    got = {r.vec_id: r for r in found.collect()}
    assert {k: (list(r.codes), r.error) for k, r in got.items()} == expected
    assert books.tolist() == [[list(e) for e in book] for book in expected_books]
    assert {k: r.label for k, r in got.items()} == {k: label for k, _, label in rows}
    few, books = cover_codes.compress_vectors(table.where("vec_id < 2"), parts=3)
    assert books.shape == (3, 2, 2) and {r.error for r in few.collect()} == {0}
    assert cover_codes.compress_vectors(table.where("vec_id = 900"))[0].count() == 0


def test_subtrees_are_assigned_whole():
    points = np.random.default_rng(0).integers(-9, 9, (3000, 4)) + np.repeat([[0], [10_000], [30_000]], 1000, axis=0)
    groups = list(cover_codes.Forest.grow(points, 2).assign(points[[0, 1000, 2000]].reshape(3, 2, 2).swapaxes(0, 1)))
    assert sum(len(low) for low, *_ in groups) < 20 and sum(size.sum() for _, size, *_ in groups) == 6000


def _searched(codes: str) -> tuple[int, str]:
    """The cheapest edits by trying all, best first."""
    best, agenda = None, [(0, "", 0, "")]
    while agenda:
        cost, edits, turn, roles = heapq.heappop(agenda)
        if best and cost > best[0]:
            return best
        if turn == len(codes) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best or (cost, edits), (cost, edits))
        more = [(3, "I", 0, role) for role in "ua"] if edits.count("I") <= len(codes) + 1 else []
        if turn < len(codes):
            code = codes[turn]
            more.append((4, "D", 1, ""))
            if code != "-":
                extra = 3 * code.isupper()
                more += [(extra, "K", 1, code.lower()), (3 + extra, "R", 1, "u"), (3 + extra, "R", 1, "a")]
        for price, edit, step, role in more:
            heapq.heappush(agenda, (cost + price, edits + edit, turn + step, roles + role))
    return best


def test_cheapest_edits_equal_search():
    draw = random.Random(3)
    cases = ["", *"suaSUA-?X", *("".join(draw.choices("suaSUA-?X", k=draw.randrange(2, 5))) for _ in range(150))]
    for codes in cases:
        assert turn_repair.cheapest_edits(codes) == turn_repair.cheapest_edits(codes, 2) == _searched(codes), codes
    long = "".join(draw.choices("ssuuaaSUA-?X", k=2000))
    assert turn_repair.cheapest_edits(long) == turn_repair.cheapest_edits(long, 4000)
