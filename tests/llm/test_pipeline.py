"""Stages of the corpus pipeline on rows that the tests build."""

from __future__ import annotations

import corpus_pipeline as pipeline
from lakestar.llm.decontamination import contamination, decontaminate

WORDS = "one two three four five six seven eight nine ten eleven twelve"


def test_short_benchmark_items_remove_no_documents(spark, tmp_path):
    spark.createDataFrame([("a", "the"), ("b", WORDS)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    texts = ["the cat sat on the mat", f"x {WORDS[:48]} y", "one two three", None, ""]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, _hits string")
    kept = pipeline.drop_test_passages(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 2, 3, 4]
    assert sorted(r.doc_id for r in decontaminate(docs, spark.read.parquet(str(tmp_path / "benchmark.parquet"))).collect()) == [2, 3, 4]


def test_near_copies_leave_one_document(spark, tmp_path):
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(3, long), (1, long + " end"), (1, long + " end"), (7, "other words altogether"), (None, long), (9, None), (8, "")]
    docs = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "doc_id long, text string, text_digest int")
    kept = pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == sorted([(1, long + " end"), (7, "other words altogether"), (0, long), (9, ""), (8, "")])
    assert {r.text_digest for r in kept.collect()} <= set(range(7))


def test_benchmark_in_many_parts(spark):
    bench = spark.createDataFrame([(str(i), f"item {i} asks a question of exactly ten words here x{i}") for i in range(40)], "item_id string, text string")
    docs = spark.createDataFrame([(i, f"so item {i} asks a question of exactly ten words here x{i} !") for i in range(50)], "doc_id long, text string")
    found = {r.doc_id: r.items for r in contamination(docs, bench, part_windows=4).collect()}
    assert found == {i: [str(i)] if i < 40 else [] for i in range(50)}
