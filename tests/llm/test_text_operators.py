"""The text operators on small rows made up for these tests, compared with
brute force, exact round trips or held-out rows, and on odd input."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from puckflow.llm import (
    cutting_stock,
    hamming_search,
    language,
    licence_templates,
    licences,
    merge_dropout,
    packing,
    page_text,
    quality_vote,
    shingle_join,
    subword,
    syncmers,
    token_counts,
)

BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = [None, "", " \n\t ", "a", "Two words", "ï 日本 🙂  x\n\ny ▁▁ z ▁", "x" * 3000, "same text", "same text", "don't  stop\n now "]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls, repeated rows and columns whose names the operators use themselves."""
    rows = [(i, t, None, "z", 1, 2) for i, t in enumerate(ODD)] + [(1, "", None, "z", 1, 2)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, id string, length int, start int")


@pytest.fixture(scope="module")
def no_docs(odd_docs):
    return odd_docs.where("false")


def _sets(texts):
    out = {}
    for key, text in texts.items():
        low = (text or "").translate({c: c + 32 for c in range(65, 91)})
        words = re.findall(r"[^\x20\x09-\x0D]+", low)
        out[key] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    return out


def _groups(texts):
    sets, group = _sets(texts), {k: k for k in texts}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                linked = shared and 100 * shared >= 80 * len(sets[a] | sets[b])
                if linked and group[b] < group[a]:
                    group[a], changed = group[b], True
    return {k: (len(sets[k]), group[k]) for k in texts}


@pytest.mark.parametrize("every_segment", [False, True])
def test_near_duplicates_equal_brute_force(spark, every_segment):
    draw = random.Random(3)
    word = lambda: "".join(draw.choices("abcdefghij", k=4))
    passage = [word() for _ in range(30)]
    texts = dict(enumerate([None, "", "one", "One", "one two three", "one two three four five six"]))
    for _ in range(12):
        base = [word() for _ in range(draw.choice([6, 12, 40, 150]))] + passage * draw.choice([0, 1])
        for _ in range(6):
            copy = list(base)
            for _ in range(draw.choice([0, 0, 1, 1, 2, 3])):
                copy[draw.randrange(len(copy))] = word()
            texts[len(texts)] = " ".join(copy)
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    found = shingle_join.near_duplicate_groups(docs, every_segment=every_segment).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _groups(texts)


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    found = shingle_join.near_duplicate_groups(odd_docs).collect()
    assert len(found) == len(ODD) + 1
    assert {r.doc_id: r.component_id for r in found} == {i: 7 if i == 8 else i for i in range(len(ODD))}
    assert shingle_join.near_duplicate_groups(no_docs).count() == 0


def test_packing_keeps_every_token_once(odd_docs, no_docs):
    from tokenizers import Tokenizer

    own = Tokenizer.from_file(BPE)
    own.encode_special_tokens = True
    pieces = packing.cut_documents(odd_docs, BPE, capacity=64)
    cut = {}
    for r in pieces.orderBy("start").collect():
        cut.setdefault(r.doc_id, {})[r.start] = np.frombuffer(r.ids, "<u4").tolist()
    for i, text in enumerate(ODD):
        assert sum(cut[i].values(), []) == own.encode(text or "", add_special_tokens=False).ids + [0]
    rows = packing.pack_pieces(pieces.drop("ids"), capacity=64).orderBy("sequence_id", "offset").collect()
    filled = {}
    for r in rows:
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 64 and len(rows) == pieces.count()
    assert packing.pack_pieces(packing.cut_documents(no_docs, BPE).drop("ids")).count() == 0


def test_plan_wastes_little():
    counts = {length: 1000 + 37 * length % 500 for length in range(1, 64)}
    plan, held = cutting_stock.plan(counts, 64), {}
    for times, content in plan:
        assert sum(length * n for length, n in content.items()) <= 64
        for length, n in content.items():
            held[length] = held.get(length, 0) + times * n
    assert held == counts
    assert sum(n * length for length, n in counts.items()) > 0.98 * 64 * sum(times for times, _ in plan)


def test_merge_dropout_is_lossless_and_seeded(odd_docs, no_docs):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=PIECES)
    plain = merge_dropout.MergeEncoder(PIECES, 0, 0.0)
    for text in filter(None, ODD):
        if "▁" not in text:
            assert plain.encode([text])[0].tolist() == model.encode(text)
    # Words merged together get the same pieces as words merged one at a time.
    draw, dropped = random.Random(2), merge_dropout.MergeEncoder(PIECES, 5, 0.3)
    words = list({" " + "".join(draw.choices("aeinorst" + "é日-", k=draw.randrange(1, 15))) for _ in range(2000)})
    for own in (plain, dropped):
        skips = [tuple(k for k in range(60) if draw.random() < own.dropout) for _ in words]
        together = own.words(words, skips)
        assert [(np.frombuffer(x, "<i4").tolist(), n) for x, n in together] == [own.word(x, iter(k)) for x, k in zip(words, skips)]
    encode = lambda seed: merge_dropout.encode_documents(odd_docs, PIECES, seed=seed, dropout=0.3)
    first, again, other = (sorted((r.doc_id, r.ids) for r in encode(s).collect()) for s in (1, 1, 2))
    assert first == again != other
    texts = {r.doc_id: r.text for r in merge_dropout.decode_documents(encode(1), PIECES).collect()}
    assert texts == {i: t or "" for i, t in enumerate(ODD)}
    assert merge_dropout.encode_documents(no_docs, PIECES).count() == 0


def test_every_occurrence_of_a_word_has_its_own_draws():
    own = merge_dropout.MergeEncoder(PIECES, 1, 0.1)
    text = " ".join(["international"] * 3000)
    one, other = own.encode([text, text], np.array([1, 2], np.uint64))
    assert one.tolist() != other.tolist() and own.decode(one.tolist()) == text
    cuts = set(own.ids)
    assert len(cuts) > 20
    # Cached results equal those of words done one at a time with the same draws.
    keys = np.arange(2000, dtype=np.uint64) * np.uint64(977)
    words = [" international", " don't", " unbelievable", " é日x"] * 500
    alone = [own.word(x, own.skips(keys[i : i + 1]))[0] for i, x in enumerate(words)]
    assert [np.frombuffer(x, "<i4").tolist() for x in own._results(words, keys)] == alone


def test_long_texts_are_encoded_in_blocks(monkeypatch):
    from tokenizers import Tokenizer

    whole, own = Tokenizer.from_file(BPE), subword.BlockEncoder(BPE)
    texts = [" ".join(filter(None, ODD)), "🙂🙂é", "a \u0085 b\u3000\u3000 c\xa0\xa0d", "a" + " " * 1_000_000 + "b"]
    monkeypatch.setattr(subword, "BLOCK", 20)
    for text in texts:
        ids, spans, at = [], [], 0
        for block, found in own(text):
            ids += found.tolist()
            spans += map(tuple, (at + own.spans(block, found)).tolist())
            at += len(block)
        expected = whole.encode(text, add_special_tokens=False)
        assert (ids, spans) == (expected.ids, expected.offsets)


def test_section_counts_add_up(spark, odd_docs, no_docs):
    rows = token_counts.section_token_counts(odd_docs.dropDuplicates(["doc_id"]), BPE).collect()
    for i, text in enumerate(ODD):
        own = [r for r in rows if r.doc_id == i]
        assert sum(r.n_tokens for r in own) == own[0].doc_tokens
        assert "".join((text or "")[r.start : r.end] for r in own if r.section is not None) == (text or "")
    # " wonder" and "ful" meet sections that cut through them.
    docs = spark.createDataFrame([(1, "a wonder", [(0, 3), (3, 8)])], "doc_id int, text string, s array<struct<start:int,end:int>>")
    assert [r.n_tokens for r in token_counts.section_token_counts(docs, BPE, sections_col="s").collect()] == [1, 1]
    assert token_counts.owners(np.array([[0, 2], [2, 6]]), np.array([0, 4]), np.array([4, 8])).tolist() == [0, 0]
    assert token_counts.section_token_counts(no_docs, BPE).count() == 0


def test_fingerprints_tell_edits_from_others(spark, odd_docs, no_docs):
    draw = random.Random(5)
    text = lambda: " ".join("".join(draw.choices("abcdefghijklmnop", k=6)) for _ in range(300))
    texts = {i * 7: text() for i in range(40)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    rows = {r.doc_id: r for r in syncmers.compare_with_edits(docs).collect()}
    keys = sorted(texts)
    for key, after in zip(keys, keys[1:] + keys[:1]):
        a, b, r = texts[key], texts[after], rows[key]
        assert r.edited == a[: len(a) - len(a) // 4] + b[: len(a) // 4]
        assert r.near_edited > 0.35 and r.near_next < 0.05
    found = syncmers.compare_with_edits(odd_docs).collect()
    prints = {r.doc_id: r.fingerprint for r in found}
    assert len(found) == len(ODD) + 1 and prints[7] == prints[8] != "" == prints[0] == prints[1]
    assert syncmers.compare_with_edits(no_docs).count() == 0


def test_fingerprints_find_passages_in_long_texts():
    draw = random.Random(6)
    text = lambda n: " ".join("".join(draw.choices("abcdefghijklmnop", k=6)) for _ in range(n))
    passage, before, after = text(30), text(7000), text(7000)
    texts = [f"{before} {passage} {after}", f"{text(7000)} {passage} {text(50)}", f"{before} {text(30)} {after}"]
    (at, own), (other_at, other), (_, changed) = syncmers.fingerprints(pa.array(texts))
    _, i, k = np.intersect1d(own, other, return_indices=True)
    inside = [(x, y) for x, y in zip(at[i] - texts[0].index(passage), other_at[k] - texts[1].index(passage)) if x == y]
    assert len(inside) > 15
    assert 0.98 < syncmers.likeness(own, changed) < 1 == syncmers.likeness(own, own)
    assert syncmers.likeness(np.array([1, 2, 3, 1], np.uint32), np.array([3, 1, 2, 1], np.uint32)) == 3 / 5


def test_nearest_codes_equal_brute_force(spark):
    draw = random.Random(7)
    codes = [(i, format(draw.getrandbits(20), "020b")) for i in range(300)]
    codes += [(i, "01" * 10) for i in range(300, 360)] + [(999, None), (5, codes[5][1])]
    table = spark.createDataFrame(codes, "vec_id bigint, code string")
    asked = table.where("vec_id % 60 = 0")
    got = {}
    for r in hamming_search.nearest_codes(table, asked, k=7, bits=20).orderBy("rank").collect():
        got.setdefault(r.vec_id, []).append((r.distance, r.neighbour_id))
    known = dict((i, c) for i, c in codes if c)
    apart = lambda a, b: sum(x != y for x, y in zip(known[a], known[b]))
    assert got == {q: sorted((apart(q, i), i) for i in known)[:7] for q in range(0, 360, 60)}
    few = hamming_search.nearest_codes(table.where("vec_id < 3"), asked, k=7, bits=20)
    assert few.count() == 3 * len(got)
    assert hamming_search.nearest_codes(table.where("false"), asked, bits=20).count() == 0


def _word_pairs(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return list(zip(words, words[1:]))


def _best_dice(text, template):
    """The greatest similarity of any passage of a text, by trying all of them."""
    pairs, known = _word_pairs(text), set(_word_pairs(template))
    best = 0.0
    for i in range(len(pairs)):
        for j in range(i + 1, min(len(pairs), i + 2 * len(_word_pairs(template))) + 1):
            own = set(pairs[i:j])
            best = max(best, 2 * len(own & known) / (len(own) + len(known)))
    return best


def test_licences_are_found_and_told_apart(spark, no_docs):
    gnu = dict((licence, text) for licence, text in licence_templates.TEMPLATES if "free software: you can" in text)
    prose = "The game went on for hours and nobody in the hall wanted to leave before the end of it. "
    bsd = [text for licence, text in licence_templates.TEMPLATES if licence.startswith("BSD")]
    cases = [
        ("Text.\n# Released under the MIT license\nMore.", {"MIT": 1}),
        (f"{prose * 3}Released under the MIT License. {prose * 3}", {"MIT": 1}),
        ("Copyright 2020 Someone\n\n" + licence_templates.MIT.replace(". ", ".\n\n"), {"MIT": 1}),
        (gnu["GPL-2.0"].replace("either version", "either\n * version"), {"GPL-2.0": 1}),
        (gnu["LGPL-3.0"], {"LGPL-3.0": 1}),
        (bsd[0], {"BSD-2-Clause": 1}), (bsd[1], {"BSD-3-Clause": 1}),
        (f"{licence_templates.APACHE_NOTICE}\n{prose}\nLicensed under CC BY-NC 4.0.\n{prose}\nLicensed under CC BY-NC 4.0.", {"Apache-2.0": 1, "CC-BY-NC-4.0": 2}),
        ("This work is licensed under the GNU General Public License, version 7.", {}),
        ("released", {}), (None, {}), ("", {}), ("Nothing is licensed here under any name at all.", {}), (prose * 2000, {}),
        (f"{prose * 2000}Released under the MIT License.", {"MIT": 1}),
    ]
    docs = spark.createDataFrame([(i, text, "z", 1) for i, (text, _) in enumerate(cases)], "doc_id int, text string, licence string, row int")
    templates = licences.notice_templates(spark)
    found = licences.scan_licences(docs, templates).collect()
    got = {i: {r.licence: r.times for r in found if r.doc_id == i} for i in range(len(cases))}
    assert got == {i: want for i, (_, want) in enumerate(cases)}
    assert {r.similarity for r in found if r.doc_id < 7} == {1.0}
    twice = {(r.doc_id, r.licence): r.times for r in licences.scan_licences(docs.union(docs), templates).collect()}
    assert twice == {(r.doc_id, r.licence): 2 * r.times for r in found}
    assert licences.scan_licences(no_docs, templates).count() == 0


def test_licence_similarity_is_that_of_the_best_passage(spark):
    template = "Anyone may copy and change this made up text for any purpose if this notice stays with every copy of it"
    draw = random.Random(5)
    texts = []
    for n in range(120):
        words = template.split()
        for _ in range(n % 6):
            place = draw.randrange(len(words))
            words[place : place + draw.randrange(2)] = [f"w{draw.randrange(99)}"] * draw.randrange(2)
        texts.append(" ".join([f"a{draw.randrange(99)}" for _ in range(9)] + words + [f"b{draw.randrange(99)}" for _ in range(9)]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = licences.scan_licences(docs, spark.createDataFrame([("own", template)], "licence string, template string"))
    found = {r.doc_id: r.similarity for r in found.collect()}
    best = {i: _best_dice(text, template) for i, text in enumerate(texts)}
    assert 60 < len(found) < 120
    assert {i for i in best if best[i] >= 0.85} <= set(found) <= {i for i in best if best[i] >= 0.8}
    # A passage ends with a shared pair, not always where its similarity is greatest.
    assert all(best[i] - 0.05 < similarity < best[i] + 1e-9 for i, similarity in found.items())


PAGE = """<html><head><title>T</title><script>var a="<p>no</p>";</script></head><body>
<header>Site</header><nav><ul><li><a href="/">Home page</a></li></ul></nav><div class="cookie-notice">Accept?</div>
<article><h1>A &amp; B</h1><p>First  long
paragraph of words.<p><b>Second</b> one<br>goes on.<div class="ad">Buy this now!</div><ul><li>Item</li></ul>
<form><label>Mail</label></form><p>Last.</p></article>
<section class="comments"><p>I disagree with this.</p></section><aside>More</aside><footer>&copy; Site</footer></body></html>"""


def test_page_text_leaves_out_the_frame(spark):
    pages = [(i, "u", PAGE) for i in range(3)] + [(3, None, None), (4, "u", ""), (5, "u", "<nav>Menu</nav>"), (6, "u", "<p>Only text")]
    rows = page_text.extract_pages(spark.createDataFrame(pages, "page_id int, url string, html string")).collect()
    text = "A & B\n\nFirst long paragraph of words.\n\nSecond one goes on.\n\nItem\n\nLast."
    assert [r.text for r in sorted(rows)] == [text] * 3 + ["", "", "", "Only text"]


def test_names_do_not_hide_the_main_text():
    body = "<p>" + "Some words of text. " * 20 + "</p>"
    text = " ".join(("Some words of text. " * 20).split())
    comments = "<div id='comments'><p>" + "I do not agree. " * 30 + "</p></div>"
    for page in (
        f"<body class='has-sidebar'><div>{body}</div><div class='sidebar'>More</div></body>",
        f"<body class='has-sidebar'><article>{body}</article></body>",
        f"<body><nav>Menu</nav><article class='post comments-open'>{body}</article></body>",
        f"<body><form action='/'><div>{body}</div></form></body>",
        f"<body><div class='page with-sidebar'>{body}</div><footer>Site</footer></body>",
        f"<body><article>{body}</article>{comments}</body>",
        f"<body><div>{body}</div>{comments}</body>",
    ):
        assert page_text.main_text(page, {}) == text, page


def test_adverts_and_other_texts_are_left_out_wherever_they_stand():
    text = " ".join(["Some words of text in a long sentence."] * 8)
    menu = "<ul><li><a href='/'>Home</a></li><li><a href='/a'>About us</a></li><li><a href='/b'>Shop</a></li></ul>"
    article = f"<article><p>{text}</p></article>"
    framed = page_text.count_tokens(f"<body><nav>{menu}</nav>{article}<footer>{menu}</footer></body>")
    assert framed["*<li>", False] == 6 and not framed["<li>", False]
    scores = {"*<li>": -3.0, "*</li>": -3.0, "*<a>": -3.0}
    pages = {
        f"<article><p>{text}<p class='ad'>Buy now<p>End.</article>": f"{text}\n\nEnd.",
        f"<article><p>One <span class='ad'>Buy</span> two</p><p>{text}</p></article>": f"One two\n\n{text}",
        f"<article><figure class=advert>Buy</figure><p>{text}</p><ul class='share'><li>X</ul><p>End.</article>": f"{text}\n\nEnd.",
        f"<article><p>{text}</p><table class='promo'><tr><td>Buy</table></article>": text,
        f"{article}<div class='related'><article><p>Other news.</p></article></div>": text,
        f"{article}<div id='comments'><article><p>I disagree.</p></article></div>": text,
        f"<div>{menu}</div><div><p>{text}</p></div><div>{menu}<p>© 2024 Site</p></div>": text,
    }
    assert {page: page_text.main_text(page, scores) for page in pages} == pages


def test_words_are_letters_and_null_vectors_have_no_code(spark):
    assert language.words("12 ² ½ ① Don't x²y Ünï") == ["don", "t", "x", "y", "ünï"]
    vectors = spark.createDataFrame([(1, [1.0, -1.0]), (2, None)], "vec_id int, embedding array<double>")
    codes = vectors.select("vec_id", hamming_search.sign_code("embedding", 3).alias("code"))
    assert dict(codes.collect()) == {1: "100", 2: None}


def _made_up(n: int):
    """Invented documents in two invented languages, every fifth one in capitals and of low quality."""
    draw, rows = random.Random(11), []
    for i in range(n):
        lang, letters = draw.choice([("aa", "abcdeklm"), ("zz", "uvwxyzop")])
        words = ["".join(draw.choices(letters, k=draw.choice([2, 2, 5]))) for _ in range(60)]
        good = i % 5 > 0
        rows.append((i, " ".join(words) if good else " ".join(words).upper() + "!!", lang, int(good)))
    return rows


def test_language_and_quality_on_held_out_rows(spark, odd_docs, no_docs):
    docs = spark.createDataFrame(_made_up(300), "doc_id bigint, text string, lang string, quality int")
    known, held = docs.where("doc_id < 200"), docs.where("doc_id >= 200")
    guessed = language.predict_language(held, known).join(held, "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in guessed]) > 0.98 and all(0 <= r.score <= 1 for r in guessed)
    voted = quality_vote.score_quality(docs, known).join(held, "doc_id").collect()
    assert np.mean([(r.score >= 0.3) == r.quality for r in voted]) > 0.98
    odd_labels = odd_docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as quality")
    for found in (language.predict_language(odd_docs, known), quality_vote.score_quality(odd_docs, odd_labels)):
        assert found.count() == len(ODD) + 1 and found.where("score is null or score < 0 or score > 1").count() == 0
    unclear = language.predict_language(odd_docs, known).where("lang_pred = 'und'")
    assert {r.doc_id for r in unclear.collect()} == {0, 1, 2}
    assert {r.lang_pred for r in language.predict_language(docs, no_docs).collect()} == {"und"}
    assert {r.score for r in quality_vote.score_quality(docs, known.where("false")).collect()} == {0.5}
    assert language.predict_language(no_docs, known).count() == quality_vote.score_quality(no_docs, known).count() == 0
