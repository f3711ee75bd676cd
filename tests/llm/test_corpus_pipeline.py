"""The stages of the corpus pipeline on small documents made up for these tests."""

from __future__ import annotations

import random

import corpus_pipeline


def _texts(n: int, letters: str) -> list[str]:
    draw = random.Random(letters)
    return [" ".join("".join(draw.choices(letters, k=4)) for _ in range(40)) for _ in range(n)]


def test_stages_keep_rows_without_ids_and_one_of_repeated_rows(spark, tmp_path):
    texts = _texts(20, "abcdeklm")
    rows = [(i, x, "aa") for i, x in enumerate(texts[:17])] + [(None, x, "aa") for x in texts[17:]]
    docs = spark.createDataFrame(rows + rows[:3] * 2 + [(None, texts[5], "aa")], "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(17)], "doc_id bigint, quality int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    for stage in (corpus_pipeline.good_quality, corpus_pipeline.known_language):
        assert sorted(map(str, stage(spark, docs, str(tmp_path)).collect())) == sorted(map(str, docs.collect()))
    kept = corpus_pipeline.one_of_each_group(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, rows))


def test_language_stage_rejects_mixed_texts_and_keeps_unlabelled_ones(spark, tmp_path):
    one, other = _texts(40, "abcdeklm"), _texts(40, "uvwxyzop")
    rows = [(i, x, "aa") for i, x in enumerate(one)] + [(100 + i, x, "zz") for i, x in enumerate(other)]
    # Every second word is of the other invented language.
    mixed = [" ".join(w for pair in zip(a.split(), b.split()) for w in pair) for a, b in zip(one[:20], other)]
    docs = spark.createDataFrame(rows + [(200 + i, x, None) for i, x in enumerate(mixed)], "doc_id int, text string, lang string")
    kept = [r.doc_id for r in corpus_pipeline.known_language(spark, docs, str(tmp_path)).collect()]
    assert sorted(x for x in kept if x < 200) == [r[0] for r in rows]
    assert len(kept) - len(rows) < 15
    unlabelled = docs.selectExpr("doc_id", "text", "cast(null as string) as lang")
    assert corpus_pipeline.known_language(spark, unlabelled, str(tmp_path)).count() == docs.count()


def test_whole_run_with_null_texts_and_without_documents(spark, tmp_path):
    texts = _texts(30, "abcdeklm")
    rows = [(i, x, "aa", "web") for i, x in enumerate(texts)] + [(50, None, "aa", "web"), (51, "", None, None), (52, texts[3], "aa", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    labels = spark.createDataFrame([(i, 1) for i in range(20)], "doc_id bigint, quality int")
    for name, own in (("some", docs), ("none", docs.where("false"))):
        own.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        labels.write.parquet(f"{tmp_path}/{name}/labels.parquet")
    packed = corpus_pipeline.run(spark, f"{tmp_path}/some")
    assert {r.doc_id for r in packed.collect()} == set(range(30))
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
