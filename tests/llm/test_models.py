"""Trained operators: held-out accuracy on made-up texts, and the language model's counts."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakestar.llm import likelihood
from lakestar.llm.likelihood import fit_language_model, score_texts
from lakestar.llm.quality import fit_quality, score_quality
from lakestar.llm.queries import tokenizer_file
from lakestar.llm.toxicity import fit_toxicity, score_toxicity, without_toxic

WORDS = ["the", "of", "and", *("".join(random.Random(i).choices("abehinorst", k=7)) for i in range(400))]


def prose(rng: random.Random, n: int) -> list[str]:
    return rng.choices(WORDS, k=n)


@pytest.fixture(scope="module")
def texts(spark):
    """Made-up texts: one in three has insults, one in four is noise."""
    rng, rows = random.Random(1), []
    for i in range(600):
        found = prose(rng, 80)
        if i % 3 == 0:
            for _ in range(4):
                found[rng.randrange(80)] = rng.choice(["blockhead", "dimwit", "nitwit"])
        rows.append((i, " ".join(w + "$$$" * (i % 4 == 0) for w in found), int(i % 3 == 0), int(i % 4 != 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")


def test_toxicity(texts):
    model = fit_toxicity(texts.where("doc_id < 400").select("doc_id", "text", F.col("toxic").alias("label")))
    held = texts.where("doc_id >= 400")
    right = score_toxicity(held, model).join(held, "doc_id").where("(score >= 0.5) = (toxic = 1)").count()
    assert right >= 190
    odd = held.sparkSession.createDataFrame([(1, None, 3), (2, "", 3)], "doc_id long, text string, score int")
    assert without_toxic(odd, model).count() == 2


def test_ordinary_texts_train_a_dictionary(texts):
    model = fit_toxicity(texts.select("doc_id", "text", F.col("toxic").alias("label")))
    insults = {b"blockhead", b"dimwit", b"nitwit"}
    assert insults <= set(model.toxic.split())
    assert {w.encode() for w in WORDS} <= set(model.ordinary.split()) and not insults & set(model.ordinary.split())


def test_toxic_words_of_a_rare_language(spark):
    """Made-up texts: most toxic ones share a few insults, some have others that only they know."""
    rng, rows = random.Random(3), []
    rare = [f"schuft{c}" for c in "abcdef"]
    for i in range(900):
        found = prose(rng, 60)
        for _ in range(4 * (i % 3 == 0)):
            found[rng.randrange(60)] = rng.choice(rare if i % 45 == 0 else ["blockhead", "dimwit"])
        rows.append((i, " ".join(found), int(i % 3 == 0)))
    model = fit_toxicity(spark.createDataFrame(rows, "doc_id long, text string, label int"))
    assert set(rare) <= {w.decode() for w in model.toxic.split()}


def test_quality(texts):
    known = texts.where("doc_id < 400")
    model = fit_quality(known.where("quality = 1"), known)
    held = texts.where("doc_id >= 400").drop("score")
    right = score_quality(held, model).join(held, "doc_id").where("(score >= 0.7) = (quality = 1)").count()
    assert right >= 190
    assert fit_quality(known.limit(0), known) is None


def test_likelihood(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(prose(rng, 30)), "en") for i in range(60)] + [(60, None, None), (61, "", "de"), (62, "The new-word " * 2, "en"), (62, "The new-word " * 2, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = score_texts(docs, fit_language_model(docs.where("doc_id < 62"), tokenizer_file())).collect()
    tokens = lambda text: [*(text or "").lower().split(), " "]
    counts = Counter(w for i, text, _ in rows if i < 62 for w in tokens(text))
    total = sum(counts.values())
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    for i, text, _ in rows:
        own = tokens(text)
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
        assert (by_id[i].n_tokens, by_id[i].n_known, by_id[i].train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert by_id[i].base_score == pytest.approx(base) and by_id[i].score < 0


def test_likelihood_is_the_same_with_a_small_table(spark, monkeypatch):
    rng = random.Random(4)
    rare = ["".join(rng.choices("abehinorst", k=9)) for _ in range(300)]
    docs = spark.createDataFrame([(i, " ".join([*prose(rng, 30), *rare[5 * i : 5 * i + 6]]), "en") for i in range(60)], "doc_id long, text string, lang string")

    def scores() -> dict[int, float]:
        return {r.doc_id: r.score for r in score_texts(docs, fit_language_model(docs.where("doc_id < 50"), tokenizer_file())).collect()}

    whole = scores()
    monkeypatch.setattr(likelihood, "TABLE_WORDS", 200)
    assert scores() == pytest.approx(whole, rel=1e-5)
