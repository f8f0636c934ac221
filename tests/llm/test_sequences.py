"""Files of token sequences: equal to the tokenizers library, read back whole, and open to random access."""

import uuid
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lakestar.llm.queries import token_sequences, tokenizer_file
from lakestar.llm.sequences import Sequences, Tokens, in_order, read_documents, write_sequences
from lakestar.sources.lake import lake_root

END = 2  # also the id of an ordinary token, "#"

# Made-up rows: null and empty texts, a null and a repeated id, the special token's own text, odd white space and a long text.
ROWS = [
    (7, "Hello  world  it's 12\x1c34 \u0085 x"), (3, None), (3, "# one # two #"), (None, "café <|endoftext|> naïve\n\n\n"), (1, ""),
    (9, "deep " * 9000), (8, "一二١² 😀".encode("utf-16", "surrogatepass").decode("utf-16")), (7, "Hello  world  it's 12\x1c34 \u0085 x"),
]


def expected(rows: list[tuple]) -> list[tuple]:
    library, start, found = Tokenizer.from_str(tokenizer_file()), 0, []
    for doc_id, text in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, END], "<u4")
        found.append((doc_id, start, len(ids), ids.tobytes()))
        start += len(ids)
    return found


@pytest.mark.parametrize("length", [5, 2048])
def test_documents_come_back_in_order(spark, length):
    docs = in_order(spark.createDataFrame(ROWS, "doc_id long, text string").selectExpr("*", "0 as ids", "'x' as start").repartition(3))
    order = [tuple(r) for r in docs.collect()]
    assert [d for d, _ in order] == [None, 1, 3, 3, 7, 7, 8, 9]
    folder = lake_root(spark, "test")
    manifest = write_sequences(docs, folder, tokenizer_file(), END, length=length)
    want = expected(order)
    assert [tuple(r) for r in read_documents(spark, folder).collect()] == want

    # Random access gives the same tokens, as views of the mapped files.
    sequences = Sequences(folder)
    assert len(sequences) == manifest.groupBy().sum("sequences").first()[0]
    pairs = [sequences[i] for i in range(len(sequences))]
    ids, mask = (np.concatenate(x) for x in zip(*pairs, strict=True))
    assert all(len(i) == len(m) == length and not i.flags.owndata for i, m in pairs)
    assert ids[mask].astype("<u4").tobytes() == b"".join(w[3] for w in want)
    with pytest.raises(IndexError):
        sequences[len(sequences)]


def test_empty_table(spark):
    folder = lake_root(spark, "test")
    write_sequences(in_order(spark.createDataFrame([], "doc_id long, text string")), folder, tokenizer_file(), END)
    assert read_documents(spark, folder).isEmpty()
    assert len(Sequences(folder)) == 0


def test_job_over_a_folder(spark, tmp_path):
    folder = f"{tmp_path}/{uuid.uuid4().hex}"
    spark.createDataFrame(ROWS[:5], "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    order = [tuple(r) for r in in_order(spark.read.parquet(f"{folder}/documents.parquet")).collect()]
    want = [(d, start, n, zlib.crc32(ids)) for d, start, n, ids in expected(order)]
    assert [tuple(r) for r in token_sequences(spark, folder).collect()] == want


def test_pieces_between_spaces_give_the_librarys_ids():
    library, own = Tokenizer.from_str(tokenizer_file()), Tokens(tokenizer_file())
    rng = np.random.default_rng(2)
    letters = [" ", " ", " ", "\n", "\t", "\x1c", "\u00a0", "\u2003", "a", "B", "'s", "'", "7", "é", "ß", "²", "日", "_", "-", "<|endoftext|>", "😀"]
    texts = ["".join(rng.choice(letters, rng.integers(0, 14))) for _ in range(20_000)]
    ids, at = own.encode(pa.array(texts))
    for i, want in enumerate(library.encode_batch(texts, add_special_tokens=False)):
        assert ids[at[i] : at[i + 1]].tolist() == want.ids, repr(texts[i])
