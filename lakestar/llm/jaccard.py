"""Similarity join of documents on the Jaccard index of their word n-grams.

Documents with equal n-gram sets are one.  MinHash bands gather the others into
families: a pair at the threshold of 0.75 misses all 32 bands of four hashes with a
probability of 5e-6, and is still found if other documents connect the two.  Within a
family the overlaps are exact: the incidence matrix of its documents and n-grams is
multiplied with itself block by block, counts add up over slices of n-grams, and pairs
whose count is below the bound that their sizes set are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestar.llm.blocks import PrefixHashes, arrow_type, blocks, lower_table, mixed, record_batches, rows, saved, spark_schema, utf8, words

BANDS, ROWS = 32, 4

#: Documents of a family that are multiplied with each other, or with as many others, at once.
BLOCK_DOCS = 1000

#: N-grams in one slice of the product.
SLICE = 4096

_LOWER = lower_table()
_WORD = np.ones(256, bool)
_WORD[[32, 9, 10, 11, 12, 13]] = False
_FACTORS = np.random.default_rng(2).integers(1, 1 << 32, BANDS * ROWS, dtype=np.uint64).astype(np.uint32) | np.uint32(1)


def shingles(column: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and 64-bit hash of every distinct n-gram of each text; a text with fewer words has all of them as one."""
    flat, offsets = utf8(column)
    flat = _LOWER[flat]
    starts, ends, row = words(flat, offsets, _WORD)
    own = PrefixHashes(flat).hashes(starts, ends)
    count = np.bincount(row, minlength=len(column))
    first = np.cumsum(count) - count
    at = np.arange(len(own))
    full = at + n <= (first + count)[row]
    short = np.flatnonzero((count > 0) & (count < n))
    begin = np.concatenate([at[full], first[short]])
    stop = np.concatenate([at[full] + n, first[short] + count[short]])
    of, found = np.concatenate([row[full], short]), PrefixHashes(own).hashes(begin, stop)
    order = np.lexsort((found, of))
    of, found = of[order], found[order]
    new = np.ones(len(of), bool)
    new[1:] = (of[1:] != of[:-1]) | (found[1:] != found[:-1])
    return of[new], found[new]


def signatures(docs: DataFrame, n: int) -> DataFrame:
    """doc_id, n_shingles, a 128-bit fingerprint of the set, and the keys of its MinHash bands."""
    schema = pa.schema([("doc_id", arrow_type(docs, "doc_id")), ("n_shingles", pa.int64()), ("low", pa.int64()), ("high", pa.int64()), ("bands", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            row, found = shingles(batch.column(1), n)
            size = np.bincount(row, minlength=batch.num_rows)
            full = np.flatnonzero(size)
            low, high = np.zeros(batch.num_rows, np.uint64), np.zeros(batch.num_rows, np.uint64)
            keys: list = [[]] * batch.num_rows
            if len(full):
                first = (np.cumsum(size) - size)[full]
                low[full], high[full] = np.add.reduceat(found, first), np.add.reduceat(mixed(found ^ np.uint64(0x5851F42D4C957F2D)), first)
                short = (found >> np.uint64(32)).astype(np.uint32) ^ found.astype(np.uint32)
                least = np.stack([np.minimum.reduceat((short ^ (short >> np.uint32(15))) * f, first) for f in _FACTORS]).astype(np.uint64)
                bands = np.zeros((BANDS, len(full)), np.uint64) + np.arange(BANDS, dtype=np.uint64)[:, None]
                for k in range(ROWS):
                    bands = mixed(bands * np.uint64(0x9E3779B97F4A7C15) + least[k::ROWS])
                for i, own in zip(full.tolist(), bands.T.view(np.int64).tolist(), strict=True):
                    keys[i] = own
            yield pa.record_batch([batch.column(0), pa.array(size, pa.int64()), pa.array(low.view(np.int64)), pa.array(high.view(np.int64)), pa.array(keys, pa.list_(pa.int64()))], schema=schema)

    return docs.mapInArrow(run, spark_schema(schema))


def components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest node) for all nodes of an undirected graph (a, b).

    Each round hangs every node's neighbours on its smallest neighbour, which makes
    long chains shrink fast; rounds go on until all edges are stars.  Each round's edges
    are written to the shared folder, so a lost executor costs one round at most.
    """
    edges = saved(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        own = least.where("root < a").select("a", F.col("root").alias("b"))
        edges = saved(larger.unionByName(own).distinct())
        least = edges.groupBy("a").agg(F.min("b").alias("root"))
        up = edges.join(least, "a").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        edges = saved(up.unionByName(least.select("a", F.col("root").alias("b"))).distinct())
        loose = edges.groupBy("a").count().where("count > 1").select("a").unionByName(edges.select(F.col("b").alias("a")).distinct().join(edges.select("a"), "a", "left_semi"))
        if loose.isEmpty():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _links(members: list[tuple[int, int, bytes]], percent: int) -> Iterator[tuple[int, int]]:
    """Each document with the first one that links connect it to, from the exact overlaps of the members' sets."""
    ids = np.array([m[0] for m in members])
    sets = [np.frombuffer(m[2], np.uint64) for m in members]
    size = np.array([len(s) for s in sets])
    row, found = np.repeat(np.arange(len(sets)), size), np.concatenate(sets)
    _, column, times = np.unique(found, return_inverse=True, return_counts=True)
    shared = times[column] > 1
    row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column.max(initial=-1)) + 1, SLICE):
        low, high = np.searchsorted(column, [start, start + SLICE])
        used, place = np.unique(row[low:high], return_inverse=True)
        incidence = np.zeros((len(used), SLICE), np.float32)
        incidence[place, column[low:high] - start] = 1
        overlap[np.ix_(used, used)] += incidence @ incidence.T
    union = size[:, None] + size[None, :] - overlap
    linked = 100 * overlap.astype(np.int64) >= percent * union.astype(np.int64)
    root = np.arange(len(ids))
    while True:
        new = np.where(linked, root[None, :], len(ids)).min(1)
        new = np.minimum(new, root)[np.minimum(new, root)]
        if (new == root).all():
            break
        root = new
    return zip(ids.tolist(), ids[root].tolist(), strict=True)


def similar_documents(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", n: int = 5, percent: int = 75) -> DataFrame:
    """Per document row: doc_id, n_shingles and component_id, the smallest doc_id that links reach.

    Two documents link if their n-gram sets' intersection is at least ``percent`` per
    cent of the union.  Texts without words are null or empty sets, linked with nothing;
    a row without doc_id has no component.  ``doc_id`` is an integer.
    """
    own = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    known = saved(signatures(own, n))
    key = ["low", "high", "n_shingles"]
    sets = saved(known.where("n_shingles > 0 and doc_id is not null").groupBy(*key).agg(F.min("doc_id").alias("first"), F.min_by("bands", "doc_id").alias("bands")))
    bands = sets.select("first", F.explode("bands").alias("band"))
    heads = bands.groupBy("band").agg(F.min("first").alias("head"), F.count("*").alias("docs")).where("docs > 1")
    family = components(bands.join(heads, "band").where("first <> head").select(F.col("first").alias("a"), F.col("head").alias("b")))
    links = components(_family_links(own, saved(family), n, percent))
    groups = sets.join(links.withColumnRenamed("node", "first"), "first", "left").select(*key, F.coalesce("component", "first").alias("component_id"))
    found = known.select("doc_id", *key).join(groups, key, "left")
    return found.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def _family_links(docs: DataFrame, family: DataFrame, n: int, percent: int) -> DataFrame:
    """Links (a, b) that connect what is linked, from all pairs of blocks of each family."""
    sizes = family.groupBy("component").agg(F.count("*").alias("size"))
    parts = F.ceil(F.col("size") / BLOCK_DOCS).cast("int")
    placed = family.join(sizes, "component").select(F.col("node").alias("doc_id"), "component", parts.alias("parts"), F.pmod(F.xxhash64("node"), parts).cast("int").alias("part"))
    schema = pa.schema([("doc_id", pa.int64()), ("component", pa.int64()), ("parts", pa.int32()), ("part", pa.int32()), ("grams", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            row, found = shingles(batch.column(4), n)
            edge = np.searchsorted(row, np.arange(batch.num_rows + 1))
            grams = [found[a:b].tobytes() for a, b in zip(edge[:-1], edge[1:], strict=True)]
            yield pa.record_batch([*batch.columns[:4], pa.array(grams, pa.binary())], schema=schema)

    # Neither side has a bound on its size, so none is broadcast.
    sets = docs.join(placed.hint("merge"), "doc_id").select("doc_id", "component", "parts", "part", "text").mapInArrow(cut, spark_schema(schema))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    pairs = sets.select("component", "doc_id", "grams", "part", other).select("component", F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two"), "doc_id", "part", "grams")
    out = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple[int, int]]:
            for _, members in groupby(rows(batches), key=lambda r: r[:3]):
                yield from _links([r[3:] for r in members], percent)

        return record_batches(((a, b) for a, b in found() if a != b), out)

    return pairs.repartition("component", "one", "two").sortWithinPartitions("component", "one", "two").mapInArrow(multiply, spark_schema(out))
