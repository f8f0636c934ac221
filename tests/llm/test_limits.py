"""Cases at the edges of the operators: wide vectors, long pieces, control characters, empty tables, entropy window by window."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakestar.llm.bpe import compiled
from lakestar.llm.likelihood import Pieces
from lakestar.llm.queries import tokenizer_file
from lakestar.llm.search import nearest_codes, sign_code
from lakestar.llm.secrets import EntropyRule, find_secrets, redact_secrets
from lakestar.llm.toxicity import fit_toxicity, score_toxicity, without_toxic


@pytest.mark.parametrize("width", [10, 128, 150])
def test_search_uses_every_number(spark, width):
    rng = np.random.default_rng(width)
    vectors = rng.standard_normal((200, width))
    vectors[50:100, :-8] = vectors[0, :-8]  # these differ in their last numbers only
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [])]
    points = spark.createDataFrame(rows, "id long, vector array<double>").select("id", sign_code(F.col("vector")).alias("code"))
    away = ((vectors[:, None] > 0) != (vectors[None] > 0)).sum(axis=2)
    want = [(q, p, int(away[q, p]), n + 1) for q in (0, 60, 120) for n, p in enumerate(np.lexsort((np.arange(200), away[q]))[:7].tolist())]
    found = nearest_codes(points, points.where("id in (0, 60, 120)"), 7)
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_lattice_sums_over_all_pieces():
    automaton = compiled(tokenizer_file())
    longest = max((piece for piece in automaton.bytes if piece == b"-" * len(piece)), key=len)
    assert len(longest) > 40
    rng = random.Random(8)
    used = {i: rng.randint(1, 50) for i in rng.sample(range(50_000), 3000)} | {automaton.bytes.index(longest): 90}
    pieces = Pieces(tokenizer_file(), used, 500)
    kept = [i for i, piece in enumerate(automaton.bytes) if piece and i not in automaton.special.values()]
    score = dict(zip((automaton.bytes[i] for i in kept), np.exp(pieces.score).tolist(), strict=True))
    assert sum(score.values()) + math.exp(pieces.stop) == pytest.approx(1)

    def probability(word: bytes) -> float:
        text, sums = b" " + word, [1.0]
        for stop in range(1, len(word) + 2):
            sums.append(sum(sums[start] * score.get(text[start:stop], 0.0) for start in range(stop)))
        return sums[-1] * math.exp(pieces.stop)

    found = [b"a", b"the", "überall".encode(), longest, b"x" + longest + b"--", b"internationalization", bytes(rng.choices(b"etaoin-", k=120))]
    assert np.exp(pieces.log_probability(found)) == pytest.approx([probability(w) for w in found], rel=1e-9)


def test_control_characters_are_no_spaces(spark):
    # Made-up credentials around the character that the scan uses itself.
    texts = ["password\u0001=abcdefgh", "password \u0001 token=abcdefgh\u0001", "\u0001\u0002secret: 'abcdefgh"]
    found = find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.spans for r in found] == ["", "assign:11:25", "assign:2:19"]


def test_entropy_spans_window_by_window(spark):
    rule, rng = EntropyRule(), random.Random(9)
    alphabets = ["0123456789abcdef", "abcdefghijklmnopqrstuvwxyz0123456789", "ABCDEFGHabcdefgh0123456789+/", "ab1", "0123456789"]
    # Made-up strings: each joins a part of many different characters to one of few.
    texts = ["".join(rng.choices(rng.choice(alphabets), k=rng.randint(5, 40))) + "".join(rng.choices("xy7", k=rng.randint(0, 30))) for _ in range(300)]
    found = {r.doc_id: r for r in find_secrets(spark.createDataFrame([(i, f"é {t} .") for i, t in enumerate(texts)], "doc_id long, text string")).collect()}
    spans = 0
    for i, text in enumerate(texts):
        least = next(bits for pattern, bits in rule.classes if re.fullmatch(pattern, text))
        entropy = [-sum(c / rule.window * math.log2(c / rule.window) for c in Counter(text[s : s + rule.window]).values()) for s in range(len(text) - rule.window + 1)]
        high = [s for s, bits in enumerate(entropy) if bits >= least - 1e-12]
        allowed = any(re.fullmatch(pattern, text) for pattern in rule.allow_whole) or not re.search("[0-9]", text)
        allowed = allowed or bool(high) and any(re.search(pattern, text[high[0] : high[-1] + rule.window]) for pattern in rule.allow)
        own = [s for s in found[i].spans.split(",") if s.startswith("entropy")]
        base = [tuple(map(int, s.split(":")[1:])) for s in found[i].spans.split(",") if s and not s.startswith("entropy")]
        want = (high[0] + 2, high[-1] + rule.window + 2) if high and not allowed else None
        if want and any(start <= want[0] and want[1] <= stop for start, stop in base):
            want = None
        assert own == ([f"entropy:{want[0]}:{want[1]}"] if want else []), text
        spans += bool(want)
    assert spans > 50


def test_allowed_words_hide_no_key_beside_them(spark):
    key = "q7Rz2LmX9vKc4TpW8sYd3NbH6gJf"  # made up for the test
    texts = [f"/srv/example/of/a/path/{key}", f"{key}AAAAAAAAAAAA", f"{key[:14]}example{key[14:]}", "0f8fad5b-d9cb-469f-a165-70867728950e"]
    found = find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.n_entropy for r in found] == [1, 1, 0, 0]
    rows = spark.createDataFrame([(1, f"a {key}", "kept"), (2, None, None)], "doc_id long, text string, _Scan string")
    assert sorted(map(tuple, redact_secrets(rows).collect())) == [(1, "a [REDACTED]", "kept"), (2, None, None)]


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    model = fit_toxicity(docs.withColumn("label", F.lit(0)).limit(0))
    assert [r.score for r in score_toxicity(docs, model).collect()] == [0.0, 0.0]
    assert without_toxic(docs, model).count() == 2 and score_toxicity(docs.limit(0), model).isEmpty()
