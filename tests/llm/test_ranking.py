"""Ranked search against scores computed document by document."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from lakestar.llm import ranking
from lakestar.llm.queries import ranked_documents, table
from lakestar.llm.ranking import build_index, candidates, rank_documents

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), w) for w in WORDS.findall(text or "")]


def best(docs: list[tuple], items: list[tuple], k: int = 10) -> list[tuple]:
    counts = [(d, Counter(terms(t))) for d, t in docs]
    lengths = [sum(c.values()) for _, c in counts]
    n, total, df = sum(x > 0 for x in lengths), sum(lengths), Counter(w for _, c in counts for w in c)
    found = []
    for item, text in set(items):
        own, scores = Counter(terms(text)), []
        for (doc, c), length in zip(counts, lengths, strict=True):
            score = 0
            for word in own.keys() & c.keys():
                m = 100 - 75 + (75 * length * n) // total
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df[word] + 1)))
                score += own[word] * weight * ((1_000_000_000 * c[word]) // (1000 * c[word] + 8 * m))
            if score > 0:
                scores.append((-score, doc is not None, doc or 0, doc))
        found += [(item, rank, doc, -score) for rank, (score, *_, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found, key=str)


@pytest.mark.parametrize("shard_bytes", [300, ranking.SHARD_BYTES])
def test_ranks_of_odd_rows(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(ranking, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(ranking, "PART_WORDS", 5)  # several rounds
    rng = np.random.default_rng(5)
    vocabulary = ["a", "B2", "café", "ÉCOLE", "x_y", "the", "日本", "z9z", "it's", "end."]
    texts = [" ".join(rng.choice(vocabulary, rng.integers(1, 12), p=np.arange(1, 11) / 55)) for _ in range(150)]
    docs = [*enumerate(texts), (None, "a the"), (7, None), (8, ""), (9, "... !"), (3, texts[3]), (3, texts[3]), (500, "the a " * 3000)]
    items = [(1, "A the THE end"), (1, "A the THE end"), (1, "café école ÉCOLE"), (2, None), (None, "x y 日本"), (4, "unseen"), (5, "")]
    index = build_index(spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as terms").repartition(3))
    found = rank_documents(index, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect()), key=str) == best(docs, items)
    assert found.schema.simpleString() == "struct<item_id:bigint,rank:int,doc_id:bigint,score:bigint>"


def test_skipping_loses_no_document():
    rng = np.random.default_rng(6)
    for trial in range(200):
        size = int(rng.integers(1, 5000))
        lists = []
        for _ in range(rng.integers(1, 9)):
            docs = np.flatnonzero(rng.random(size) < rng.choice([0.001, 0.02, 0.3, 1.0]))
            if len(docs):
                lists.append((docs, rng.integers(1, rng.choice([3, 1000]), len(docs))))
        want = np.zeros(size, np.int64)
        for docs, gains in lists:
            want[docs] += gains
        if not lists:
            continue
        docs, scores = candidates(lists, size // 16, 10, 1)
        assert (want[docs] == scores).all() and len(set(docs.tolist())) == len(docs)
        kth = max(1, int(np.sort(want)[-min(10, size)]))
        assert set(np.flatnonzero(want >= kth).tolist()) <= set(docs.tolist()), trial


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    some = spark.createDataFrame([(1, 1, "word")], none.schema)
    for docs, items in ((none, some), (some, none), (none, none)):
        assert rank_documents(build_index(docs), items).isEmpty()


def test_job_over_a_folder(spark, sf0001):
    docs, items = (list(map(tuple, table(spark, sf0001, n).select(i, "text").collect())) for n, i in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert sorted(map(tuple, ranked_documents(spark, sf0001).collect()), key=str) == best(docs, items)
