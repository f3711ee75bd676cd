"""Keys by which near duplicates meet, on word lists made up for these tests."""

from __future__ import annotations

import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from puckflow.llm import shingle_join
from puckflow.llm.hashing import shingle_sets

PAIRS = 20_000


def _shared_keys(rare: int) -> np.ndarray:
    """How many keys each pair shares: 100 words, `rare` of them not common, and the same with 25 rare ones more."""
    draw, texts = np.random.default_rng(rare), []
    common = [f"c{i}" for i in range(2000)]
    for i in range(PAIRS):
        own = [common[k] for k in draw.choice(2000, 100 - rare, replace=False)] + [f"r{i}.{k}" for k in range(rare)]
        texts += [" ".join(own), " ".join(own + [f"m{i}.{k}" for k in range(25)])]
    frequent = SimpleNamespace(value=np.sort(shingle_sets(pa.array(common), 1)[0]))
    batch = pa.record_batch([pa.array(range(len(texts))), pa.array(texts)], names=["id", "text"])
    keys = [x for part in shingle_join._sketcher(1, 80, frequent)([batch]) for x in part.column("keys").to_pylist()]
    return np.array([len(set(a) & set(b)) for a, b in zip(keys[::2], keys[1::2])])


@pytest.mark.parametrize("rare", [20, 50])
def test_documents_of_common_passages_meet_their_extensions(rare):
    assert _shared_keys(rare).min() > 0


def test_every_linked_pair_shares_a_segment():
    """Sets of all small sizes with as many differences as a link allows, in both ways."""
    draw, texts = np.random.default_rng(1), []
    for i in range(PAIRS):
        n = int(draw.integers(3, 60))
        extra = int(draw.integers(0, n // 4 + 1))
        lost = int(draw.integers(0, n // 5 + 1))
        if 100 * (n - lost) < 80 * (n + extra):
            lost = 0
        own = [f"{i}.{k}" for k in range(n)]
        texts += [" ".join(own), " ".join(own[lost:] + [f"m{i}.{k}" for k in range(extra)])]
    batch = pa.record_batch([pa.array(range(len(texts))), pa.array(texts)], names=["id", "text"])
    sketch = shingle_join._sketcher(1, 80, SimpleNamespace(value=np.zeros(0, np.uint64)), every_segment=True)
    rows = [r for part in sketch([batch]) for r in part.select(["set_a", "keys"]).to_pylist()]
    assert all(a["set_a"] == b["set_a"] or set(a["keys"]) & set(b["keys"]) for a, b in zip(rows[::2], rows[1::2]))


def _keys(texts: list[str]) -> list[set[int]]:
    sketch = shingle_join._sketcher(1, 80, SimpleNamespace(value=np.zeros(0, np.uint64)))
    batch = pa.record_batch([pa.array(range(len(texts))), pa.array(texts)], names=["id", "text"])
    return [set(own) for part in sketch([batch]) for own in part.column("keys").to_pylist()]


def test_no_choice_of_new_words_parts_a_linked_pair():
    """900 words, and the same with up to 200 more, each of which takes a key away that was left."""
    base, left, added = " ".join(f"w{i}" for i in range(900)), None, []
    for start in range(0, 4000, 500):
        new = [f"n{i}" for i in range(start, start + 500)]
        own, *extended = _keys([base, *[f"{base} {word}" for word in new]])
        left = own if left is None else left
        for word, keys in zip(new, extended):
            if left - keys and len(added) < 200:
                left, added = left & keys, [*added, word]
    own, other = _keys([base, " ".join([base, *added])])
    assert own & other


def test_keys_of_a_large_batch_take_little_memory():
    """8 MB of text, of which only a part is worked on at once."""
    texts = [" ".join(f"{i}.{k}" for k in range(300)) for i in range(3000)]
    tracemalloc.start()
    _keys(texts[:1])
    batch = pa.record_batch([pa.array(range(len(texts))), pa.array(texts)], names=["id", "text"])
    sketch = shingle_join._sketcher(5, 80, SimpleNamespace(value=np.zeros(0, np.uint64)))
    tracemalloc.reset_peak()
    before = tracemalloc.get_traced_memory()[0]
    rows = sum(part.num_rows for part in sketch([batch]))
    used = tracemalloc.get_traced_memory()[1] - before
    tracemalloc.stop()
    assert rows == len(texts) and used < 40 << 20, used


def test_marks_find_every_listed_row_without_moving_the_others(spark):
    rows = spark.range(20_000).selectExpr("id", "id % 7 AS part", "repeat('x', 50) AS text")
    listed = spark.range(0, 20_000, 40).selectExpr("id", "id % 7 AS part")
    marked = shingle_join._marked(rows, listed, ["id", "part"])
    assert marked.columns == [*rows.columns, "marked"]
    found = [r.id for r in marked.where("marked").collect()]
    assert set(found) >= set(range(0, 20_000, 40)) and len(found) < 510
    assert marked.where("not marked").count() == 20_000 - len(found)
    assert "hashpartitioning(id" not in marked._jdf.queryExecution().executedPlan().toString()
    assert not shingle_join._marked(rows, listed.limit(0), ["id", "part"]).where("marked").count()
