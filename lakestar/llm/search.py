"""Exact nearest neighbours of binary codes by multi-index hashing.

A code is a list of 64-bit words, each of four segments of 16 bits.  Codes within distance d of
a query agree with it in one of all m segments up to d // m bits.  So the search looks up each segment with no
bit changed, then with one, two and more, verifies the distances of what it finds, and
stops when the k-th best is within the distance that the radius reached covers.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from lakestar.llm.blocks import arrow_type, record_batches, rows, spark_schema

SEGMENTS, SEGMENT_BITS = 4, 16

#: Distinct codes in one index.
SHARD_CODES = 200_000

_FLIPS = np.bitwise_count(np.arange(1 << SEGMENT_BITS, dtype=np.uint32))
#: Changes of a segment, by the number of bits that they change.
_MASKS = [np.flatnonzero(_FLIPS == r) for r in range(SEGMENT_BITS + 1)]


def sign_code(vector: Column) -> Column:
    """Code of a vector, a bit for each of its numbers that is set if the number is above 0; null for null or empty vectors.

    Every 64 numbers make one word of the code, a long.
    """

    def word(first: Column) -> Column:
        return F.aggregate(F.slice(vector, first, 64), F.lit(0).cast("long"), lambda code, x: F.shiftleft(code, 1).bitwiseOR(F.when(x > 0, 1).otherwise(0).cast("long")))

    return F.when(F.size(vector) > 0, F.transform(F.sequence(F.lit(1), F.greatest(F.size(vector), F.lit(1)), F.lit(64)), word))


class MultiIndex:
    """Distinct codes (rows of 64-bit words), sorted by each of their segments."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        segments = self._segments(codes)
        self.orders = [np.argsort(x, kind="stable") for x in segments]
        self.starts = [np.searchsorted(x[o], np.arange((1 << SEGMENT_BITS) + 1)) for x, o in zip(segments, self.orders, strict=True)]

    @staticmethod
    def _segments(codes: np.ndarray) -> list[np.ndarray]:
        return [(word >> np.uint64(SEGMENT_BITS * s)).astype(np.int64) & ((1 << SEGMENT_BITS) - 1) for word in codes.T for s in range(SEGMENTS)]

    def nearest(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Indices and distances of the k nearest codes and of all others as near as the k-th."""
        found, away = np.zeros(0, np.int64), np.zeros(0, np.int64)
        segments = [int(x[0]) for x in self._segments(query[None])]
        for radius, masks in enumerate(_MASKS):
            new = [found]
            for s, segment in enumerate(segments):
                keys = segment ^ masks
                low, size = self.starts[s][keys], self.starts[s][keys + 1] - self.starts[s][keys]
                low, size = low[size > 0], size[size > 0]
                at = np.repeat(low - (np.cumsum(size) - size), size) + np.arange(size.sum())
                new.append(self.orders[s][at])
            found = np.unique(np.concatenate(new))
            away = np.bitwise_count(self.codes[found] ^ query).sum(axis=1, dtype=np.int64)
            covered = len(segments) * (radius + 1) - 1
            if (away <= covered).sum() >= min(k, len(self.codes)):
                break
        last = np.partition(away, min(k, len(away)) - 1)[min(k, len(away)) - 1]
        return found[away <= last], away[away <= last]


def _words(df: DataFrame) -> Column:
    return F.col("code") if isinstance(df.schema["code"].dataType, ArrayType) else F.array("code")


def nearest_codes(points: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k nearest points of every query: query_id, point_id, distance and rank.

    Both tables have ``id`` and ``code`` (one or more words of 64 bits, as a long or an array of longs); rows without
    one of them are left out, and words that a shorter code lacks are 0.  Equal distances are ranked by point id, and repeated rows count once.  A query
    that is a point finds itself.  Every shard of points is indexed in a task and meets all
    queries, which arrive in batches; points with equal codes are one entry.
    """
    points, queries = (x.where("id is not null and code is not null").select("id", _words(x).alias("code")) for x in (points, queries))
    longest = points.select("code").unionByName(queries.select("code")).agg(F.max(F.size("code"))).first()[0] or 1
    full = F.concat("code", F.array_repeat(F.lit(0).cast("long"), F.lit(longest) - F.size("code")))
    points, queries = (x.select("id", full.alias("code")).distinct() for x in (points, queries))
    equal = Window.partitionBy("code").orderBy("id")
    near = points.withColumn("place", F.row_number().over(equal)).where(F.col("place") <= k).drop("place")
    shards = max(1, -(-near.select("code").distinct().count() // SHARD_CODES))
    index = near.select(F.pmod(F.xxhash64("code"), F.lit(shards)).cast("int").alias("shard"), F.lit(0).alias("kind"), "id", "code")
    asked = queries.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(1).alias("kind"), "id", "code")
    parts = F.pmod(F.xxhash64("id"), F.lit(16)).cast("int")
    schema = pa.schema([("query_id", arrow_type(queries, "id")), ("code", pa.list_(pa.int64())), ("distance", pa.int32())])

    def search(found: Iterator[tuple]) -> Iterator[tuple]:
        for _, shard in groupby(found, key=lambda r: r[:2]):
            codes = []
            searcher = None
            for _, _, kind, own, code in shard:
                if kind == 0:
                    codes.append(code)
                    continue
                searcher = searcher or MultiIndex(np.array(codes, np.int64).reshape(-1, longest).view(np.uint64))
                if len(searcher.codes):
                    at, away = searcher.nearest(np.array(code, np.int64).view(np.uint64), k)
                    yield from zip([own] * len(at), searcher.codes[at].view(np.int64).tolist(), away.tolist(), strict=True)

    codes = index.select("shard", "kind", "code").distinct().select("shard", F.explode(F.sequence(F.lit(0), F.lit(15))).alias("part"), "kind", F.lit(None).cast(queries.schema["id"].dataType).alias("id"), "code")
    rows_of = codes.unionByName(asked.select("shard", parts.alias("part"), "kind", "id", "code"))
    order = ["shard", "part", "kind"]
    found = rows_of.repartition("shard", "part").sortWithinPartitions(*order).mapInArrow(lambda batches: record_batches(search(rows(batches)), schema), spark_schema(schema))
    best = Window.partitionBy("query_id").orderBy("distance", "point_id")
    pairs = found.join(near.withColumnRenamed("id", "point_id"), "code").select("query_id", "point_id", "distance")
    return pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
