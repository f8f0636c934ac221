"""Removal of long repeated strings by suffix sorting.

A byte goes if a string of ``length`` bytes that covers it starts anywhere else in the
corpus as well.  Equal strings contain the same local minima of a rolling hash
(anchors), so only strings around anchors that occur more than once can repeat; the
bytes around these go to the bucket of their anchor.

In each bucket the suffixes are put in order up to ``length`` bytes, one bucket at a
time.  A difference cover keeps that small: only suffixes at positions whose remainder
modulo ``PERIOD`` is in the cover are ranked to full depth, by doubling.  All suffixes are
then grouped by their first ``PERIOD`` bytes, and ties are resolved by the ranks of two
cover positions at the same distance behind both suffixes, which the cover guarantees.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakestar.llm.blocks import PrefixHashes, arrow_type, blocks, record_batches, rows, saved, spark_schema, utf8
from lakestar.llm.decontamination import merged_spans

#: Suffixes closer than this are told apart by their own bytes.
PERIOD = 64

#: Every difference modulo 64 is one between two of these.
COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)

#: Bytes that the rolling hash of an anchor covers.
GRAM = 200

#: Bytes of text that one task sorts at once, unless the strings around a single anchor take more.
BUCKET_BYTES = 2 << 20


@lru_cache(maxsize=1)
def shifts() -> np.ndarray:
    """For two remainders modulo PERIOD, how far behind both of them cover positions stand."""
    inside = np.zeros(PERIOD, bool)
    inside[list(COVER)] = True
    out = np.full((PERIOD, PERIOD), -1)
    at = np.arange(PERIOD)
    for shift in range(PERIOD - 1, -1, -1):
        both = inside[(at + shift) % PERIOD]
        out[np.ix_(both, both)] = shift
    if (out < 0).any():
        raise ValueError("the cover misses a difference")
    return out


def anchors(flat: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each string of ``length`` bytes the position of its anchor, and the hash at each position.

    The anchor is the leftmost smallest hash among the string's grams.
    """
    n = len(flat) - GRAM + 1
    at = np.arange(n)
    hashes = PrefixHashes(flat).hashes(at, at + GRAM)
    width = length - GRAM + 1
    # Minimum of each window from the minima of its two halves of a power of two, with positions to break ties.
    low, place, size = hashes, at, 1
    while 2 * size <= width:
        a, b = slice(0, len(low) - size), slice(size, None)
        right = low[b] < low[a]
        low, place, size = np.where(right, low[b], low[a]), np.where(right, place[b], place[a]), 2 * size
    a, b = slice(0, n - width + 1), slice(width - size, width - size + n - width + 1)
    return np.where(low[b] < low[a], place[b], place[a]), hashes


def repeated_suffixes(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of the suffixes at ``starts`` share their first ``length`` bytes with another one.

    ``text`` holds ``length`` bytes behind every start.  Memory is some dozen bytes for
    each byte of text.
    """
    padded = np.concatenate([text, np.zeros(length + PERIOD + 8, np.uint8)])
    inside = np.zeros(PERIOD, bool)
    inside[list(COVER)] = True
    sample = np.flatnonzero(inside[np.arange(len(text) + PERIOD) % PERIOD])
    # Ranks of the cover positions: by PERIOD bytes first, then by pairs of ranks at twice the depth.
    rank = np.zeros(len(text) + 2 * length + 2 * PERIOD, np.int64)
    rank[sample] = _ranks(_keys(padded, sample))
    done = PERIOD
    while done < length:
        step = min(done, (length - done + PERIOD - 1) // PERIOD * PERIOD)
        pairs = rank[sample] * (len(sample) + 1) + rank[sample + step]
        rank[sample] = np.unique(pairs, return_inverse=True)[1] + 1
        done += step
    # Order by the first PERIOD bytes; then all ties at once, each against the middle of its group.
    group = _ranks(_keys(padded, starts))
    order = np.argsort(group, kind="stable")
    group, place, shift = group[order], np.arange(len(order)), shifts()
    while True:
        edge = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]])) if len(group) else np.zeros(0, np.int64)
        size = np.diff(np.concatenate([edge, [len(group)]]))
        tied = np.repeat(size > 1, size)
        if not tied.any():
            break
        at = starts[order[place]]
        pivot = np.repeat(at[edge + size // 2], size)
        behind = shift[at % PERIOD, pivot % PERIOD]
        side = np.sign(rank[at + behind] - rank[pivot + behind])
        key = np.repeat(np.arange(len(size)), size) * 3 + side + 1
        again = np.argsort(key, kind="stable")
        order[place] = order[place][again]
        left = (tied & (side != 0))[again]  # what equals its pivot is in place
        group, place = key[again][left], place[left]
    hashes = PrefixHashes(text).hashes(starts[order], starts[order] + length)
    same = hashes[1:] == hashes[:-1]
    repeated = np.zeros(len(starts), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    return repeated


def _keys(padded: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The PERIOD bytes at each position, as numbers that compare as the bytes do."""
    eight = np.lib.stride_tricks.sliding_window_view(padded, 8)
    return np.stack([eight[at + k].view(">u8").ravel().astype(np.uint64) for k in range(0, PERIOD, 8)])


def _ranks(keys: np.ndarray) -> np.ndarray:
    """Places of the columns among all distinct columns, from 1 on."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), np.int64)
    if len(order):
        new[0] = 1
        new[1:] = (keys[:, order[1:]] != keys[:, order[:-1]]).any(0)
    rank = np.empty(len(order), np.int64)
    rank[order] = np.cumsum(new)
    return rank


def _pieces(texts: DataFrame, length: int) -> DataFrame:
    """Texts (digest, copy, text) as pieces, each the strings in a row that share an anchor.

    Returns hash (of the anchor), data (hash of the piece's bytes), digest, copy, start (of the
    first string) and n (number of strings).
    """
    schema = pa.schema([("hash", pa.int64()), ("data", pa.int64()), ("digest", pa.binary()), ("copy", pa.int64()), ("start", pa.int32()), ("n", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            flat, offsets = utf8(batch.column(2))
            if len(flat) < length:
                continue
            place, hashes = anchors(flat, length)
            at = np.arange(len(place))
            row = np.searchsorted(offsets, at, "right") - 1
            at = at[at + length <= offsets[row + 1]]
            if not len(at):
                continue
            row, place = row[at], place[at]
            edge = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (row[1:] != row[:-1])]))
            row, start, n, place = row[edge], at[edge], np.diff(np.concatenate([edge, [len(at)]])), place[edge]
            data = PrefixHashes(flat).hashes(start, start + n + length - 1)
            of = pa.array(row)
            yield pa.record_batch(
                [
                    pa.array(hashes[place].view(np.int64)),
                    pa.array(data.view(np.int64)),
                    batch.column(0).take(of),
                    batch.column(1).take(of),
                    pa.array(start - offsets[row], pa.int32()),
                    pa.array(n, pa.int32()),
                ],
                schema=schema,
            )

    return texts.mapInArrow(run, spark_schema(schema))


def _repeated_runs(pieces: DataFrame, length: int) -> DataFrame:
    """digest, start and stop of what repeats in pieces (hash, digest, start, times, bytes), from one bucket of anchors after the other.

    Pieces that occur several times repeat whole; others are compared with them, and they
    are left out of the result.
    """
    schema = pa.schema([("digest", pa.binary()), ("start", pa.int32()), ("stop", pa.int32())])

    def sort(bucket: dict[bytes, tuple[bytes, int, int]]) -> Iterator[pa.RecordBatch]:
        sizes, owners = np.array([len(data) for data in bucket]), list(bucket.values())
        number, first = sizes - length + 1, np.cumsum(sizes) - sizes
        of = np.repeat(np.arange(len(bucket)), number)
        within = np.arange(len(of)) - np.repeat(np.cumsum(number) - number, number)
        found = repeated_suffixes(np.frombuffer(b"".join(bucket), np.uint8), first[of] + within, length)
        found &= np.array([times == 1 for _, _, times in owners])[of]
        of, within = of[found], within[found]
        new = np.ones(len(of) + 1, bool)
        new[1:-1] = (of[1:] != of[:-1]) | (within[1:] != within[:-1] + 1)
        begin, end = within[new[:-1]].tolist(), within[new[1:]].tolist()
        runs = ((owners[k][0], owners[k][1] + i, owners[k][1] + j + length) for k, i, j in zip(of[new[:-1]].tolist(), begin, end, strict=True))
        return record_batches(runs, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket: dict[bytes, tuple[bytes, int, int]] = {}  # a repeated row brings its pieces again
        size, last = 0, None
        for hashed, digest, start, times, data in rows(batches):
            if hashed != last and size > BUCKET_BYTES:
                yield from sort(bucket)
                bucket, size = {}, 0
            size, last = size + (0 if data in bucket else len(data)), hashed
            bucket[data] = (digest, start, times)
        if bucket:
            yield from sort(bucket)

    return pieces.repartition("hash").sortWithinPartitions("hash").mapInArrow(run, spark_schema(schema))


def remove_repeats(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", length: int = 400) -> DataFrame:
    """Per document row: doc_id, kept (the remaining bytes), n_bytes, n_removed and n_spans.

    Texts are UTF-8 bytes; a null text is empty.  All occurrences of a repeated string
    go, the first as well, and what is left may end within a character.  Pieces are counted
    by their hashes first, so a passage that stands in many documents is sorted once.
    """
    if length < GRAM:
        raise ValueError(f"length must be {GRAM} at least")
    own = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    own = own.withColumns({"digest": F.unhex(F.md5("text")), "copy": F.xxhash64("doc_id")})
    pieces = saved(_pieces(own.select("digest", "copy", "text"), length))
    kinds = pieces.groupBy("hash", "data").agg(F.count("*").alias("times")).withColumn("kinds", F.count("*").over(Window.partitionBy("hash")))
    again = saved(pieces.join(kinds.where("times > 1 or kinds > 1"), ["hash", "data"]))
    # Pieces that share an anchor but not all bytes are compared, each kind by the bytes of one occurrence.
    one = again.where("kinds > 1").groupBy("hash", "data", "times").agg(F.min(F.struct("digest", "copy", "start", "n")).alias("at"))
    wanted = one.groupBy("at.digest", "at.copy").agg(F.collect_list(F.struct("hash", "times", "at.start", "at.n")).alias("pieces"))
    cut_out = own.join(wanted, ["digest", "copy"]).select("digest", F.col("text").cast("binary").alias("bytes"), "pieces").select("digest", "bytes", F.inline("pieces"))
    compared = cut_out.select("hash", "digest", "start", "times", F.substring("bytes", F.col("start") + 1, F.col("n") + length - 1).alias("data"))
    whole = again.where("times > 1").select("digest", "start", (F.col("start") + F.col("n") + length - 1).cast("int").alias("stop"))
    spans = _repeated_runs(compared, length).unionByName(whole).groupBy("digest").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    marked = own.join(spans, "digest", "left").select("doc_id", "spans", "text")
    schema = pa.schema([("doc_id", arrow_type(own, "doc_id")), ("kept", pa.binary()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            out = []
            for spans, text in zip(*(c.to_pylist() for c in batch.columns[1:]), strict=True):
                data = text.encode()
                gone = merged_spans((s["start"], s["stop"]) for s in spans or ())
                edges = [0, *(x for span in gone for x in span), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                out.append((kept, len(data), len(data) - len(kept), len(gone)))
            yield pa.record_batch([batch.column(0), *(pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), list(schema)[1:], strict=True))], schema=schema)

    return marked.mapInArrow(cut, spark_schema(schema))
