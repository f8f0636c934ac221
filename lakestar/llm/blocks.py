"""Texts of Arrow batches as flat UTF-8 buffers, in blocks of bounded size."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from lakestar.sources.lake import lake_root

#: Bytes of text that a block holds at most, unless one row alone is longer.
BLOCK_BYTES = 1 << 20

#: Tasks' arrays that the driver adds up itself.
SUMS = 64

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts, one after the other, and the n + 1 offsets of the rows; null is empty."""
    column = pc.fill_null(column, "")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    flat = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None and data.size else np.zeros(0, np.uint8)
    return flat, at - at[0]


def blocks(batches: Iterator[pa.RecordBatch], text: str, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches' rows in order, in slices whose ``text`` column holds about ``size`` bytes."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, at = utf8(batch.column(batch.schema.get_field_index(text)))
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(at, at[start] + size, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The batches' rows as tuples, one after the other."""
    for batch in batches:
        for start in range(0, batch.num_rows, 1024):
            yield from zip(*(c.to_pylist() for c in batch.slice(start, 1024).columns), strict=True)


def record_batches(found: Iterator[tuple], schema: pa.Schema, size: int = 1024) -> Iterator[pa.RecordBatch]:
    """Tuples as record batches of at most ``size`` rows."""
    found = iter(found)
    while part := list(islice(found, size)):
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*part, strict=True), schema, strict=True)], schema=schema)


def arrow_type(df: DataFrame, column: str) -> pa.DataType:
    return to_arrow_type(df.schema[column].dataType)


def saved(df: DataFrame) -> DataFrame:
    """The rows, written once to a new folder that all executors share and read from there.

    The folder lies in the session's checkpoint folder, which must be set.
    """
    path = lake_root(df.sparkSession, "saved")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def total(df: DataFrame, part: Callable[[Iterator[pa.RecordBatch]], np.ndarray]) -> np.ndarray:
    """Sum of the arrays that ``part`` makes of each partition; all have one shape.

    Beyond ``SUMS`` partitions, tasks add the arrays up in groups before the driver does.
    """
    schema = pa.schema([("sums", pa.binary()), ("kind", pa.string())])

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = part(batch for batch in batches if batch.num_rows)
        yield pa.record_batch([[found.tobytes()], [found.dtype.str]], schema=schema)

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = None
        for sums, kind in rows(batches):
            found = np.frombuffer(sums, kind) + (0 if found is None else found)
        if found is not None:
            yield pa.record_batch([[found.tobytes()], [found.dtype.str]], schema=schema)

    sums, parts = df.mapInArrow(first, spark_schema(schema)), df.rdd.getNumPartitions()
    while parts > SUMS:
        parts = math.isqrt(parts)
        sums = sums.repartition(parts).mapInArrow(again, spark_schema(schema))
    return sum(np.frombuffer(r.sums, r.kind) for r in sums.collect())


def spark_schema(schema: pa.Schema) -> StructType:
    return from_arrow_schema(schema)


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    n = 1 << bits
    up, down = np.full(n, _MULTIPLIER, np.uint64), np.full(n, _INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 .. n of the hash multiplier, and of its inverse, modulo 2^64."""
    return _powers(max(21, int(n).bit_length()))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class PrefixHashes:
    """64-bit hashes of any ranges of ``values``; equal ranges have equal hashes, also across arrays."""

    def __init__(self, values: np.ndarray):
        up, self.down = powers(len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[: len(values)], out=self.sums[1:])

    def hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mixed((self.sums[stops] - self.sums[starts]) * self.down[starts] + (stops - starts).astype(np.uint64))


def range_hashes(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hashes of ``values[start:stop]`` for all ranges."""
    return PrefixHashes(values).hashes(starts, stops)


def words(flat: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of each maximal run of word bytes; runs end where their row ends.

    ``is_word`` says for each of the 256 byte values whether it belongs to words.
    """
    inside = np.zeros(len(flat) + 2, bool)
    inside[1:-1] = is_word[flat]
    first, last = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(flat))]
    first[edges] = inside[edges + 1]
    last[edges - 1] = inside[edges]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def lower_table() -> np.ndarray:
    """Byte translation that lower-cases A-Z and nothing else."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores behind it until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
