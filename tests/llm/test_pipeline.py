"""The whole pipeline on documents made up for the test, with columns named like those that its stages use."""

from __future__ import annotations

import random

import corpus_pipeline
from featurewright.llm import copies, mixing, quality


def made_up(spark):
    r = random.Random(12)
    words = ["tree", "lake", "stone", "river", "a", "of", "the", "wind", "light", "road"] + [f"word{c}" for c in "abcdefghij"]
    texts = [" ".join(r.choice(words) for _ in range(80)) for _ in range(300)]
    texts += [texts[5]] * 20 + [texts[6].replace(" ", "  ")] + [texts[7] + " end"] + [None, "", "short text", "again and again " * 60]
    rows = [(i, t, "abc"[i % 3], f"own {i}", f"sha {i}", i * 10, -i, f"n {i}", i % 2 == 0) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, source string, _chars string, text_sha256 string, block int, size int, n_words string, kept boolean"
    return spark.createDataFrame(rows + [rows[3]], schema).repartition(3), spark.createDataFrame([(i, 1) for i in range(50)], "doc_id long, quality int")


def test_stages_keep_the_columns_of_the_caller(spark, tmp_path):
    docs, labels = made_up(spark)
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    given = {r["doc_id"]: r for r in docs.collect()}
    ids = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        rows = docs.collect()
        assert all(r == given[r["doc_id"]] for r in rows), name
        ids.append(sorted(r["doc_id"] for r in rows))
        docs = spark.createDataFrame(rows, docs.schema)
    good, single, apart, mixed = ids
    assert set(good) == set(range(322)) and good.count(3) == 2
    assert single == sorted({*range(322)} - {*range(300, 320), 6})
    assert apart == sorted({*single} - {321})
    assert set(mixed) <= set(apart) and max(map(mixed.count, mixed)) <= 3


def test_run(spark, tmp_path):
    docs, labels = made_up(spark)
    labels.write.parquet(str(tmp_path / "full" / "labels.parquet"))
    docs.write.parquet(str(tmp_path / "full" / "documents.parquet"))
    encoded = corpus_pipeline.run(spark, str(tmp_path / "full")).collect()
    assert 200 < len(encoded) and all(r["n_tokens"] > 80 for r in encoded)
    labels.write.parquet(str(tmp_path / "none" / "labels.parquet"))
    docs.limit(0).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0


def test_added_columns_replace_those_of_the_same_name(spark):
    docs, labels = made_up(spark)
    marked = copies.mark_copies(docs)
    assert marked.count() == docs.count() and marked.where("text_sha256 like 'sha%'").count() == 0 and marked.where("_chars like 'own%'").count() == docs.count()
    assert mixing.mix(docs).where("size >= 0 and block >= 0").count() == docs.count()
    assert quality.judge_documents(docs, labels).where("kept").count() == quality.keep_good(docs, labels).count()
