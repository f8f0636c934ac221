"""Text operators against plain Python on rows that the tests build: nulls, empty and long texts, repeats, odd characters."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from lakestar.llm.bpe import Automaton, Encoder
from lakestar.llm.chat import ChatTemplate, format_chats, read_chats
from lakestar.llm.decontamination import contamination, decontaminate
from lakestar.llm.jaccard import similar_documents
from lakestar.llm.queries import tokenizer_file
from lakestar.llm.repeats import remove_repeats, repeated_suffixes
from lakestar.llm.search import nearest_codes
from lakestar.llm.secrets import find_secrets, redact_secrets

TEXT = "doc_id long, text string"


def prose(words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abehinorst", k=rng.randint(2, 8))) for _ in range(words))


def test_chats_are_read_back(spark):
    # Made-up turns: marks and escapes inside texts, a wrong order, nulls, an unknown role, repeated rows.
    turns = [
        (1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "<\\s> <\\\\/s> <<SYS>>"), (2, 0, "assistant", "first"),
        (3, None, None, None), (3, 1, "tool|>", "<|role:x"), (3, 1, "tool|>", "<|role:x"), (None, 0, "user", ""),
    ]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").selectExpr("*", "1 as loss")
    found = {r.conv_id: r for r in read_chats(format_chats(df)).collect()}
    for conv, r in found.items():
        own = sorted(((t is not None, t or 0, role or "", text or "") for c, t, role, text in turns if c == conv))
        said = "".join(f"{role}\n{text}\n" for *_, role, text in own)
        learned = "".join(text for *_, role, text in own if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(own), hashlib.sha256(said.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert len(found) == 4 and found[1].in_order and not found[2].in_order


def test_marks_that_overlap_are_refused():
    with pytest.raises(ValueError):
        ChatTemplate(marks={"user": ("<a<b", "<b>")})


def test_contamination(spark):
    item = prose(14, 1)
    rows = [(1, f"x {item.upper()} y"), (2, " ".join(item.split()[:9])), (3, None), (4, ""), (5, "Short, item!"), (5, "Short, item!"), (6, prose(3000, 2))]
    docs = spark.createDataFrame(rows, TEXT).selectExpr("*", "7 as n_hit")
    bench = spark.createDataFrame([(10, item), (10, item), (2, "short item"), (3, None), (4, "")], "item_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in contamination(docs, bench, part_windows=2).collect()}
    assert found == {1: (16, 14, ["10"]), 2: (9, 0, []), 3: (0, 0, []), 4: (0, 0, []), 5: (2, 2, ["2"]), 6: (3000, 0, [])}
    assert sorted(r.doc_id for r in decontaminate(docs, bench).collect()) == [2, 3, 4, 6]
    assert {r.doc_id: r.text for r in decontaminate(docs, bench, remove="spans").collect()}[1] == "x  y"
    assert contamination(docs, bench.limit(0)).where("contaminated").isEmpty()


def test_secrets(spark):
    # Made-up credentials.
    rows = [
        (1, "secret=token: abcdefgh token=secret=abcdefgh"), (2, None), (3, ""), (4, "\u0001 é😀 password = 'abc123' 0123456789abcdef01234567"),
        (5, "token=abcdef " * 600), (6, "AKIA" * 9 + " " + "f" * 23), (7, "K9x2Lm4Qp7Rt1Vb8Nc3Wd6"),
    ]
    docs = spark.createDataFrame(rows, TEXT)
    found = {r.doc_id: r for r in find_secrets(docs).collect()}
    assign = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    for i, text in rows:
        spans = [(m.start(), 0, m.end(), "assign") for m in assign.finditer(text or "") if len(m[2]) >= 6]
        spans += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]{16,}", text or "")]
        spans += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]{24,}", text or "")]
        listed = ",".join(f"{kind}:{start}:{stop}" for start, _, stop, kind in sorted(spans))
        assert found[i].base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
    assert found[7].spans == "entropy:0:22"
    hidden = {r.doc_id: r.text for r in redact_secrets(docs).collect()}
    assert hidden[2] is None and hidden[7] == "[REDACTED]" and hidden[6] == "[REDACTED] " + "f" * 23


def test_encoding_equals_the_library():
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    import json

    encoder, rng = Encoder(Automaton(json.loads(tokenizer_file()))), random.Random(3)
    texts = ["", "a" * 57, " <|endoftext|> x", "it's\r\n\t 12 ⅷ\x85\x1c", "ab" * 3000, prose(500, 4)]
    texts += ["".join(chr(rng.choice([rng.randint(1, 0x2FF), rng.randint(0x300, 0xD7FF), 32])) for _ in range(50)) for _ in range(300)]
    for text, ids in zip(texts, encoder(texts), strict=True):
        own = np.frombuffer(ids, "<u4")
        assert own.tolist() == library.encode(text, add_special_tokens=False).ids
        assert encoder.automaton.decode(own).decode() == text


def test_similar_documents(spark):
    base = prose(200, 5).split()
    near = [*base[:100], "changed", *base[101:]]
    rows = [(4, " ".join(base)), (3, " ".join(near)), (9, " ".join(base).upper()), (9, " ".join(base).upper()), (1, prose(200, 6)), (5, None), (6, ""), (7, "two words"), (8, "Two words"), (None, "two words")]
    found = {(r.doc_id, r.component_id, r.n_shingles) for r in similar_documents(spark.createDataFrame(rows, TEXT)).collect()}
    assert found == {(4, 3, 196), (3, 3, 196), (9, 3, 196), (1, 1, 196), (5, 5, 0), (6, 6, 0), (7, 7, 1), (8, 7, 1), (None, 7, 1)} or found == {(4, 3, 196), (3, 3, 196), (9, 3, 196), (1, 1, 196), (5, 5, 0), (6, 6, 0), (7, 7, 1), (8, 7, 1), (None, None, 1)}


@pytest.mark.parametrize("letters", [1, 3, 60])
def test_suffix_order_finds_all_repeats(letters):
    rng = np.random.default_rng(letters)
    text = rng.integers(97, 97 + letters, 4000).astype(np.uint8)
    text[2500:3300] = text[100:900]
    starts = np.arange(len(text) - 399)
    strings = [text[i : i + 400].tobytes() for i in starts]
    counts = Counter(strings)
    assert repeated_suffixes(text, starts, 400).tolist() == [counts[s] > 1 for s in strings]


def test_repeats_are_removed(spark):
    shared = prose(120, 7)[:500]
    rows = [(1, f"one {shared} end"), (2, f"{shared}"), (3, "é" * 300), (4, None), (5, ""), (6, prose(300, 8)), (7, prose(90, 9)[:399]), (8, prose(90, 9)[:399])]
    found = {r.doc_id: r for r in remove_repeats(spark.createDataFrame(rows, TEXT)).collect()}
    assert bytes(found[1].kept) == b"one  end" or found[1].n_removed >= 500
    assert (found[2].n_removed, found[3].n_removed, found[3].n_spans) == (500, 600, 1)
    assert [found[i].n_removed for i in (4, 5, 6, 7, 8)] == [0] * 5


def test_removed_bytes_equal_a_plain_count(spark):
    # A passage in different contexts, copies, a repeated row, and periodic text.
    passage = prose(120, 11)[:450]
    rows = [(i, f"{prose(30, 20 + i)} {passage[i % 3 * 20 :]} {prose(30, 60 + i)}") for i in range(12)]
    rows += [(20, prose(200, 12)), (21, prose(200, 12)), (22, "ab " * 400), (23, f"{prose(40, 13)} {'ab ' * 200}é"), (None, prose(200, 12)), rows[0], rows[0]]
    texts = [text.encode() for _, text in rows]
    counts = Counter(text[i : i + 400] for text in texts for i in range(len(text) - 399))
    want = []
    for (doc_id, _), text in zip(rows, texts, strict=True):
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - 399):
            if counts[text[i : i + 400]] > 1:
                gone[i : i + 400] = True
        want.append((str(doc_id), bytes(b for b, g in zip(text, gone, strict=False) if not g), int(gone.sum()), int((gone[1:] < gone[:-1]).sum())))
    found = [(str(r.doc_id), bytes(r.kept), r.n_removed, r.n_spans) for r in remove_repeats(spark.createDataFrame(rows, TEXT)).collect()]
    assert sorted(found) == sorted(want)


def test_nearest_codes_are_exact(spark):
    rng = random.Random(10)
    codes = [(i, rng.getrandbits(63) if i % 3 else 5) for i in range(400)]
    points = spark.createDataFrame([*codes, (None, 1), (1000, None)], "id long, code long")
    found = sorted(tuple(r) for r in nearest_codes(points, points.where("id % 100 = 0"), 5).collect())
    want = [(q, i, d, n + 1) for q, c in codes if q % 100 == 0 for n, (d, i) in enumerate(sorted(((c ^ x).bit_count(), i) for i, x in codes)[:5])]
    assert found == sorted(want)
