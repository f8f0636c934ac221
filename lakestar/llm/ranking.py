"""Ranked search for words: the best documents for each of many items, from an inverted index in shards.

``build_index`` turns documents into shards, each an inverted index of about ``SHARD_BYTES``
of text.  ``rank_documents`` searches every shard for every item by a hybrid of two ways:

* Lists of rare words are summed term by term into accumulators.  These then act as one more
  list with a bound, and their best sums already say how good a document must be.
* That list and the long ones are read document by document.  Lists whose bounds together
  stay below the worst of the best documents so far cannot bring in a new one: they
  are only looked up for documents that the other lists name, and all between is skipped.

Words are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakestar.llm.blocks import arrow_type, blocks, lower_table, range_hashes, record_batches, saved, spark_schema, total, utf8, words

#: Text that a shard covers, unless one document alone is longer.
SHARD_BYTES = 16 << 20

#: Distinct words of the items that are searched for at once; more items take several rounds.
PART_WORDS = 1_000_000

#: A list is short if it holds one in so many of the shard's documents, or fewer.
SHORT_SHARE = 16

#: Documents that are looked at together before the bar is raised.
WINDOW = 1024

#: Bytes of words: digits, letters, and all of characters beyond ASCII.
WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def _postings(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word counts of each row's ``text``; and word, row and number of occurrences, sorted by word, then row."""
    flat, at = utf8(batch.column("text"))
    starts, ends, row = words(flat, at, WORD)
    lengths = np.bincount(row, minlength=batch.num_rows)
    found = range_hashes(lower_table()[flat], starts, ends)
    order = np.argsort(found, kind="stable")
    found, row = found[order], row[order]
    first = np.flatnonzero(np.r_[True, (found[1:] != found[:-1]) | (row[1:] != row[:-1])][: len(found)])
    return lengths, found[first], row[first], np.diff(np.r_[first, len(found)])


#: Arrays of a shard and their types.
ARRAYS = {"lengths": "<i8", "terms": "<u8", "first": "<i8", "places": "<u4", "counts": "<u4"}


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    """Each shard's arrays, by name, without copying them; and ``doc_ids`` if the batches have it."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield {n: np.frombuffer(c[i].as_buffer(), ARRAYS[n]) if n in ARRAYS else c[i].values for n, c in zip(batch.schema.names, batch.columns, strict=True)}


def build_index(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Shards of an inverted index over all words of the documents, saved in the shared folder.

    Words are runs of digits, letters A to Z in either case, and characters beyond ASCII.  Null texts have none.
    Each row is one shard: doc_ids, lengths (words of each document), terms (hashes, sorted), first (where each
    term's list starts), places (documents of all lists) and counts.
    """
    own = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    schema = pa.schema([("doc_ids", pa.list_(arrow_type(own, "doc_id"))), *((name, pa.binary()) for name in ARRAYS)])

    def shard(parts: list[tuple]) -> pa.RecordBatch:
        doc_ids, lengths, terms, row, counts = zip(*parts, strict=True)
        bases = np.cumsum([0, *map(len, doc_ids)])
        places = np.concatenate([r + base for r, base in zip(row, bases, strict=False)])
        terms = np.concatenate(terms)
        order = np.argsort(terms, kind="stable")
        terms = terms[order]
        first = np.flatnonzero(np.r_[True, terms[1:] != terms[:-1]][: len(terms)])
        found = [np.concatenate(lengths), terms[first], np.r_[first, len(terms)], places[order], np.concatenate(counts)[order]]
        ids = pa.array([[i for own in doc_ids for i in own.to_pylist()]], schema.field("doc_ids").type)
        packed = [pa.array([x.astype(kind).tobytes()], pa.binary()) for x, kind in zip(found, ARRAYS.values(), strict=True)]
        return pa.record_batch([ids, *packed], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in blocks(batches, "text"):
            if parts and size + batch.nbytes > SHARD_BYTES:
                yield shard(parts)
                parts, size = [], 0
            parts.append((batch.column("doc_id"), *_postings(batch)))
            size += int(utf8(batch.column("text"))[1][-1])
        if parts:
            yield shard(parts)

    return saved(own.mapInArrow(run, spark_schema(schema)))


def _item_words(items: DataFrame, item_id: str, text: str) -> DataFrame:
    """Distinct items with at least one word: item_id, terms (sorted hashes) and counts."""
    own = items.select(F.col(item_id).alias("item_id"), F.col(text).alias("text")).distinct()
    schema = pa.schema([("item_id", arrow_type(own, "item_id")), ("terms", pa.binary()), ("counts", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            for batch in blocks(batches, "text"):
                _, terms, row, counts = _postings(batch)
                for i, item in enumerate(batch.column("item_id").to_pylist()):
                    if (row == i).any():
                        yield item, terms[row == i].tobytes(), counts[row == i].astype("<i8").tobytes()

        return record_batches(found(), schema)

    return own.mapInArrow(run, spark_schema(schema))


def _places(ordered: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted value stands in a sorted array that isn't empty, and whether it is there at all."""
    at = np.minimum(np.searchsorted(ordered, wanted), len(ordered) - 1)
    return at, ordered[at] == wanted


def candidates(lists: list[tuple[np.ndarray, np.ndarray]], short: int, k: int, bar: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents and scores that hold the k best of one shard, as far as they reach ``bar``.

    Each list has its documents, ascending, and what its word adds to their scores.
    """
    rare = [own for own in lists if len(own[0]) <= short]
    lists = [own for own in lists if len(own[0]) > short]
    if rare:
        docs, gains = (np.concatenate(x) for x in zip(*rare, strict=True))
        order = np.argsort(docs, kind="stable")
        docs = docs[order]
        first = np.flatnonzero(np.r_[True, docs[1:] != docs[:-1]])
        sums = np.add.reduceat(gains[order], first)
        lists.append((docs[first], sums))
        if len(sums) >= k:
            bar = max(bar, int(np.partition(sums, -k)[-k]))
    lists.sort(key=lambda own: own[1].max())
    reach = np.cumsum([own[1].max() for own in lists])  # what a list and all weaker ones add at most
    found, scores, at = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
    while True:
        weak = int(np.searchsorted(reach, bar, "left"))
        leading = [(docs, gains, int(np.searchsorted(docs, at))) for docs, gains in lists[weak:]]
        at = min((int(docs[i]) for docs, _, i in leading if i < len(docs)), default=-1)
        if at < 0:
            return np.concatenate(found), np.concatenate(scores)
        sums, named = np.zeros(WINDOW, np.int64), np.zeros(WINDOW, bool)
        for docs, gains, i in leading:
            stop = int(np.searchsorted(docs, at + WINDOW))
            sums[docs[i:stop] - at] += gains[i:stop]
            named[docs[i:stop] - at] = True
        here = np.flatnonzero(named)
        sums, here = sums[here], here + at
        for j in range(weak - 1, -1, -1):
            open_ = sums + reach[j] >= bar
            sums, here = sums[open_], here[open_]
            docs, gains = lists[j]
            place, there = _places(docs, here)
            sums += np.where(there, gains[place], 0)
        good = sums >= bar
        found.append(here[good])
        scores.append(sums[good])
        if good.any() and sum(map(len, scores)) >= k:
            bar = max(bar, int(np.partition(np.concatenate(scores), -k)[-k]))
        at += WINDOW


def rank_documents(index: DataFrame, items: DataFrame, *, k: int = 10, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """Per item its ``k`` best documents with a score above 0: item_id, rank (from 1), doc_id, score; saved in the shared folder.

    A word's weight falls with the documents that hold it; its part in a score grows with its
    occurrences, less and less, and falls with the document's length.  All but the weight's
    logarithm is whole-number arithmetic.  Equal scores are ordered by doc_id, null first.  A repeated
    document row is a document of its own; equal items count once, and items that differ in their text are
    ranked by themselves even if they share an id.
    """
    queries = saved(_item_words(items, item_id, text))
    size = queries.agg(F.sum(F.octet_length("terms") / 8)).first()[0] or 0
    parts = max(1, math.ceil(size / PART_WORDS))
    part = F.pmod(F.xxhash64("item_id", "terms", "counts"), F.lit(parts))
    found = [saved(_rank_part(index, queries.where(part == i), k)) for i in range(parts)]
    return reduce(DataFrame.unionByName, found)


def _rank_part(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    own = queries.collect()
    terms = [np.frombuffer(q.terms, "<u8") for q in own]
    wanted = np.unique(np.concatenate([*terms, np.zeros(0, np.uint64)]))
    weights, n_docs, n_words = _weights(index, wanted)
    asked = [(np.searchsorted(wanted, t), np.frombuffer(q.counts, "<i8")) for q, t in zip(own, terms, strict=True)]
    shared = index.sparkSession.sparkContext.broadcast((wanted, weights, asked))
    doc_id = arrow_type(index, "doc_ids").value_type
    schema = pa.schema([("item", pa.int64()), ("doc_id", doc_id), ("score", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, weights, asked = shared.value
        best: list[list[tuple]] = [[] for _ in asked]
        for shard in _shards(batches):
            if not len(shard["terms"]):
                continue
            damping = 8 * (25 + 75 * shard["lengths"] * n_docs // n_words)
            held, found = _places(shard["terms"], wanted)
            lists = {}
            for i in np.flatnonzero(found & (weights > 0)).tolist():
                own = slice(*shard["first"][held[i] : held[i] + 2])
                docs, tf = shard["places"][own].astype(np.int64), shard["counts"][own].astype(np.int64)
                lists[i] = docs, weights[i] * (1_000_000_000 * tf // (1000 * tf + damping[docs]))
            for item, (terms, repeats) in enumerate(asked):
                chosen = [(lists[i][0], lists[i][1] * n) for i, n in zip(terms.tolist(), repeats.tolist(), strict=True) if i in lists]
                if chosen:
                    bar = -best[item][-1][0] if len(best[item]) == k else 1
                    docs, scores = candidates(chosen, len(damping) // SHORT_SHARE, k, bar)
                    ids = shard["doc_ids"].take(pa.array(docs)).to_pylist()
                    new = [(-score, doc is not None, doc) for doc, score in zip(ids, scores.tolist(), strict=True)]
                    best[item] = sorted(best[item] + new)[:k]
        return record_batches(((item, doc, -score) for item, own in enumerate(best) for score, _, doc in own), schema)

    found = index.mapInArrow(run, spark_schema(schema))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = index.sparkSession.createDataFrame([(i, q.item_id) for i, q in enumerate(own)], f"item long, item_id {queries.schema['item_id'].dataType.simpleString()}")
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def _weights(index: DataFrame, wanted: np.ndarray) -> tuple[np.ndarray, int, int]:
    """Weight of each word, number of documents with words, and number of words in all."""

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        found = np.zeros(len(wanted) + 2, np.int64)
        for shard in _shards(batches):
            if len(shard["terms"]):
                at, there = _places(shard["terms"], wanted)
                found[:2] += np.count_nonzero(shard["lengths"]), shard["lengths"].sum()
                found[2:] += np.where(there, np.diff(shard["first"])[at], 0)
        return found

    n_docs, n_words, *df = (total(index.select("lengths", "terms", "first"), count) + np.zeros(len(wanted) + 2, np.int64)).tolist()
    return np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * d + 1))) for d in df], np.int64), n_docs, n_words
