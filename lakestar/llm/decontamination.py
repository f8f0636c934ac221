"""Benchmark decontamination: training documents that repeat passages of test items.

The benchmark's normalised word windows form a hash index that is broadcast in
parts of bounded size; the documents are scanned against it in one pass, every
hash hit is verified on the words themselves, and the words that test windows
cover are reported, cut out, or lead to the document's removal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestar.llm.blocks import blocks, lower_table, range_hashes, saved, utf8, words

#: Windows in one part of the index; a part takes about 200 bytes a window in each Python worker.
PART_WINDOWS = 250_000

#: Parts that a worker holds at the same time.
PARTS_AT_ONCE = 8

_LOWER = lower_table()
#: Words consist of digits, letters and everything beyond ASCII.
_WORD = np.zeros(256, bool)
_WORD[48:58] = _WORD[97:123] = _WORD[128:] = True

_HITS = "array<struct<start:int,stop:int,item:string>>"


def _windows(batch: pa.RecordBatch, text: str):
    """Lower-cased bytes, and start, end, row and 64-bit hash of each word."""
    flat, offsets = utf8(batch.column(batch.schema.get_field_index(text)))
    flat = _LOWER[flat]
    starts, ends, row = words(flat, offsets, _WORD)
    return flat, offsets, starts, ends, row, range_hashes(flat, starts, ends)


def _normalised(flat: np.ndarray, starts: np.ndarray, ends: np.ndarray, i: int, n: int) -> bytes:
    return b" ".join(flat[s:e].tobytes() for s, e in zip(starts[i : i + n], ends[i : i + n], strict=True))


def benchmark_windows(benchmark: DataFrame, item_id: str, text: str, window: int) -> DataFrame:
    """One row per distinct (n_words, words, item): the windows that must not occur in training text.

    An item with fewer words than ``window`` is a window by itself; one without words has none.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            flat, _, starts, ends, row, _ = _windows(batch, "text")
            count = np.bincount(row, minlength=batch.num_rows)
            first = np.cumsum(count) - count
            items, found = batch.column(0).to_pylist(), []
            for r in np.flatnonzero(count):
                n = min(window, int(count[r]))
                for i in range(first[r], first[r] + count[r] - n + 1):
                    found.append((n, _normalised(flat, starts, ends, i, n), items[r]))
            for k in range(0, len(found), 50_000):
                part = list(zip(*found[k : k + 50_000], strict=True))
                yield pa.record_batch([pa.array(part[0], pa.int32()), pa.array(part[1], pa.binary()), pa.array(part[2], pa.string())], ["n_words", "words", "item"])

    source = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(text).alias("text"))
    return source.mapInArrow(cut, "n_words int, words binary, item string").distinct()


class _Part:
    """One part of the index: hashes by window length, and the items of each exact window."""

    def __init__(self, rows: pa.Table):
        self.items: dict[bytes, list[str | None]] = {}
        lengths: dict[int, set[bytes]] = {}
        for n, window, item in zip(*(rows.column(c).to_pylist() for c in ("n_words", "words", "item")), strict=True):
            self.items.setdefault(window, []).append(item)
            lengths.setdefault(n, set()).add(window)
        self.hashes = {n: np.unique(np.array([self._hash(w) for w in found], np.uint64)) for n, found in lengths.items()}
        self.filters = {n: self._filter(h) for n, h in self.hashes.items()}

    @staticmethod
    def _hash(window: bytes) -> np.uint64:
        flat = np.frombuffer(window, np.uint8)
        starts, ends, _ = words(flat, np.array([0, len(flat)]), _WORD)
        own = range_hashes(flat, starts, ends)
        return range_hashes(own, np.array([0]), np.array([len(own)]))[0]

    @staticmethod
    def _filter(hashes: np.ndarray) -> np.ndarray:
        seen = np.zeros(1 << 22, bool)
        seen[(hashes & np.uint64((1 << 22) - 1)).astype(np.int64)] = True
        return seen

    def hits(self, flat, starts, ends, row, own) -> Iterator[tuple[int, int, int, list[str | None]]]:
        """(row, first word, last word + 1, items) of each verified window."""
        for n, hashes in self.hashes.items():
            if len(own) < n:
                continue
            at = np.flatnonzero(row[: len(row) - n + 1] == row[n - 1 :])
            found = range_hashes(own, at, at + n)
            near = self.filters[n][(found & np.uint64((1 << 22) - 1)).astype(np.int64)]
            at, found = at[near], found[near]
            same = hashes[np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)] == found
            for i in at[same].tolist():
                if items := self.items.get(_normalised(flat, starts, ends, i, n)):
                    yield int(row[i]), i, i + n, items


def scan_benchmark(docs: DataFrame, benchmark: DataFrame, *, text: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = 10, part_windows: int = PART_WINDOWS, into: str = "_hits") -> DataFrame:
    """The documents with a column ``into``: array of (start, stop, item).

    ``start`` and ``stop`` count the document's words (stop exclusive).  A null or
    empty text has no hits; a benchmark row without id marks words but names no
    item (its ``item`` is null).  An empty benchmark hits nothing.  The index goes
    out in parts of at most about ``part_windows`` windows, each scanned after the
    other, so a benchmark of any size is covered whole.  After every eight parts the
    documents are saved, which frees the workers of the parts so far.
    """
    found = benchmark_windows(benchmark, item_id, item_text, window)
    total = found.count()
    parts = max(1, -(-total // part_windows))
    if parts > 1:
        found = saved(found)
    docs = docs.withColumn(into, F.array().cast(_HITS))
    for k in range(parts):
        if k and k % PARTS_AT_ONCE == 0:
            docs = saved(docs)
        rows = found.where(F.pmod(F.xxhash64("words"), F.lit(parts)) == k).toArrow()
        if rows.num_rows:
            docs = docs.mapInArrow(_scanner(docs.sparkSession.sparkContext.broadcast(rows), text, into), docs.schema)
    return docs


def _scanner(index, text: str, into: str):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = _Part(index.value)
        for batch in blocks(batches, text):
            flat, _, starts, ends, row, own = _windows(batch, text)
            place, field = batch.schema.get_field_index(into), batch.schema.field(into)
            more: dict[int, list[dict]] = {}
            for r, start, stop, items in part.hits(flat, starts, ends, row, own):
                more.setdefault(r, []).extend({"start": start, "stop": stop, "item": item} for item in items)
            if more:
                first = np.searchsorted(row, np.arange(batch.num_rows))
                hits = batch.column(place).to_pylist()
                for r, own_hits in more.items():
                    base = int(first[r])
                    hits[r] = hits[r] + [h | {"start": h["start"] - base, "stop": h["stop"] - base} for h in own_hits]
                batch = batch.set_column(place, field, pa.array(hits, field.type))
            yield batch

    return scan


def contamination(docs: DataFrame, benchmark: DataFrame, *, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """Per document row: doc_id, n_words, n_hit (words inside any test window), n_items, items (sorted), items_sha256, contaminated."""
    own = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    found = scan_benchmark(own, benchmark, text="text", into="hits", **options)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            flat, offsets = utf8(batch.column(1))
            _, _, row = words(_LOWER[flat], offsets, _WORD)
            n_words, hits = np.bincount(row, minlength=batch.num_rows), batch.column(2).to_pylist()
            items = [sorted({h["item"] for h in own_hits if h["item"] is not None}) for own_hits in hits]
            columns = [
                batch.column(0),
                pa.array(n_words, pa.int64()),
                pa.array([_covered(own_hits) for own_hits in hits], pa.int64()),
                pa.array([len(x) for x in items], pa.int64()),
                pa.array(items, pa.list_(pa.string())),
                pa.array([hashlib.sha256(",".join(x).encode()).hexdigest() for x in items], pa.string()),
            ]
            yield pa.record_batch(columns, ["doc_id", "n_words", "n_hit", "n_items", "items", "items_sha256"])

    kind = own.schema["doc_id"].dataType.simpleString()
    out = found.mapInArrow(count, f"doc_id {kind}, n_words long, n_hit long, n_items long, items array<string>, items_sha256 string")
    return out.withColumn("contaminated", F.col("n_hit") > 0)


def _covered(hits: list[dict]) -> int:
    return sum(stop - start for start, stop in merged_spans((h["start"], h["stop"]) for h in hits))


def merged_spans(spans) -> list[tuple[int, int]]:
    """Union of half-open ranges as sorted, disjoint ranges."""
    out: list[tuple[int, int]] = []
    for start, stop in sorted(set(spans)):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], stop))
        else:
            out.append((start, stop))
    return out


def decontaminate(docs: DataFrame, benchmark: DataFrame, *, text: str = "text", remove: str = "documents", least_words: int = 1, **options) -> DataFrame:
    """The documents, with their own columns, without test passages.

    ``remove="documents"`` leaves out every document that a test window hits;
    ``remove="spans"`` keeps all documents and cuts the hit words, with what
    stands between them, out of the texts.  Items with fewer than ``least_words``
    words are passed over: a short one can be a phrase that any text may use.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove is 'documents' or 'spans', not {remove!r}")
    into = "_hits"
    while into in docs.columns:
        into += "_"
    found = scan_benchmark(docs, benchmark, text=text, into=into, **options)
    if least_words > 1:
        found = found.withColumn(into, F.filter(into, lambda hit: hit["stop"] - hit["start"] >= least_words))
    if remove == "documents":
        return found.where(F.size(into) == 0).drop(into)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, text):
            place = batch.schema.get_field_index(text)
            hits = batch.column(batch.schema.get_field_index(into)).to_pylist()
            if any(hits):
                flat, offsets = utf8(batch.column(place))
                starts, ends, row = words(_LOWER[flat], offsets, _WORD)
                first, texts = np.searchsorted(row, np.arange(batch.num_rows)), batch.column(place).to_pylist()
                for r, own in enumerate(hits):
                    if own:
                        at, kept = offsets[r], []
                        for start, stop in merged_spans((h["start"], h["stop"]) for h in own):
                            kept.append(flat[at : starts[first[r] + start]].tobytes())
                            at = ends[first[r] + stop - 1]
                        kept.append(flat[at : offsets[r + 1]].tobytes())
                        texts[r] = b"".join(kept).decode()
                batch = batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))
            yield batch

    return found.mapInArrow(cut, found.schema).drop(into)
