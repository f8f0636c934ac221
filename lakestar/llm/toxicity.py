"""Toxicity by compression distance.

Two zstandard dictionaries are trained: one on toxic texts, of the words that are typical
of them, and one on ordinary texts, of the words that are common there.  Each word of a
text, with a gap on either side, is a window.  A window that the toxic dictionary
compresses better than the ordinary one speaks for toxicity, by the bytes that it gains;
words that only begin like a toxic one gain less, and those that also begin like an
ordinary one gain nothing.  A document's score follows from how many of its windows gain
how much, with weights that are calibrated on texts held out of the dictionaries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestar.llm.blocks import arrow_type, blocks, saved, spark_schema

_SPACED = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

#: On either side of each word, in windows and dictionaries, so that whole words match further than parts.
_GAP = b"   "

#: An ordinary word stands in at least this share of the ordinary texts; rarer ones would bring in the beginnings of toxic words too.
ORDINARY_SHARE = 0.01

#: How many times more often toxic texts have a toxic word.
LEAST_RATIO = 3

#: Bytes that a window gains at least, for each group of features.
GAINS = (1, 3, 5, 7, 9, 12)

#: Distinct words whose gains a task remembers.
KNOWN_WORDS = 200_000

#: Stands at the end of both dictionaries and in front of each window, so that no window is stored uncompressed.
_CARRIER = b"0123456789 9876543210 0123498765 5678943210"


def normalised_words(text: str) -> list[bytes]:
    return text.lower().encode().translate(_SPACED).split()


@dataclass
class ToxicityModel:
    """Two dictionaries' contents, and the weights of a document's features."""

    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...] = ()

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        out, size = [], max(13, max(len(self.ordinary), len(self.toxic)).bit_length() + 1)
        for content in (self.ordinary, self.toxic):
            data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            parameters = zstandard.ZstdCompressionParameters(
                window_log=size, hash_log=size, chain_log=size, search_log=1, min_match=7, target_length=0, strategy=zstandard.STRATEGY_FAST,
                write_checksum=False, write_content_size=False, write_dict_id=False,
            )
            data.precompute_compress(compression_params=parameters)
            out.append(zstandard.ZstdCompressor(dict_data=data, compression_params=parameters))
        return out


class Gains:
    """Bytes that each word of a text gains with the toxic dictionary over the ordinary one."""

    def __init__(self, model: ToxicityModel):
        self.ordinary, self.toxic = (c.compress for c in model.compressors())
        self.known: dict[bytes, int] = {}

    def of_word(self, word: bytes) -> int:
        window = _GAP.join([_CARRIER, word, b""])
        if len(self.known) >= KNOWN_WORDS:
            self.known.clear()
        gain = self.known[word] = len(self.ordinary(window)) - len(self.toxic(window))
        return gain

    def features(self, text: str | None) -> list[float]:
        """For each least gain: whether any window has it, how many have, and their share."""
        found, known = normalised_words(text or ""), self.known
        gains = np.array([known[w] if w in known else self.of_word(w) for w in found], np.int64)
        counts = np.array([(gains >= least).sum() for least in GAINS], float)
        return np.concatenate([counts > 0, np.log1p(counts), 10 * counts / max(1, len(found))]).tolist()


def window_gains(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and the features of each text's windows."""
    schema = pa.schema([("doc_id", arrow_type(docs, "doc_id")), ("features", pa.list_(pa.float64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = Gains(model)
        for batch in blocks(batches, "text"):
            out = [gains.features(text) for text in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(out, schema.field(1).type)], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(run, spark_schema(schema))


def _word_counts(sample: DataFrame) -> DataFrame:
    """word, and how many toxic (t) and ordinary (o) texts have it; the empty word counts the texts.

    ``t_after`` tells after how many different words it stands in toxic texts, up to 63.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            counts: dict[bytes, list[int]] = {}
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found = normalised_words(text)
                for word, before in {b"": b"", **dict(zip(found, [b"", *found], strict=False))}.items():
                    entry = counts.setdefault(word, [0, 0, 0])
                    entry[0 if toxic else 1] += 1
                    entry[2] |= toxic << crc32(before) % 63
            values = list(zip(*counts.values(), strict=True))
            yield pa.record_batch([pa.array(list(counts), pa.binary()), *(pa.array(v, pa.int64()) for v in values)], ["word", "t", "o", "before"])

    counts = sample.select("text", F.col("label").cast("int")).mapInArrow(run, "word binary, t long, o long, before long")
    return counts.groupBy("word").agg(F.sum("t").alias("t"), F.sum("o").alias("o"), F.bit_count(F.bit_or("before")).alias("t_after"))


def _contents(counts: DataFrame) -> tuple[bytes, bytes]:
    """Contents of the toxic and the ordinary dictionary; the best words stand last.

    Toxic words are those that toxic texts contain more often than chance explains, each
    by its own counts: its log-likelihood ratio is one that chance reaches for less than
    one of all the words compared.  Those follow many different words, as what a group
    of copies repeats always follows the same word.
    """
    n_toxic, n_ordinary = next(((r.t, r.o) for r in counts.where(F.col("word") == F.lit(b"")).collect()), (0, 0))
    t, o, share = F.col("t"), F.col("o"), n_toxic / max(1, n_toxic + n_ordinary)

    def surplus(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, 2 * seen * F.log(seen / expected)).otherwise(0.0)

    without = n_toxic + n_ordinary - t - o
    evidence = surplus(t, (t + o) * share) + surplus(o, (t + o) * (1 - share)) + surplus(n_toxic - t, without * share) + surplus(n_ordinary - o, without * (1 - share))
    spread = F.col("t_after") >= F.greatest(F.lit(3), F.least(F.lit(24), t / 4))
    least = 2 * np.log(max(1, counts.where(spread).count()))
    typical = counts.where(spread & (t * n_ordinary > LEAST_RATIO * o * n_toxic)).select("word", evidence.alias("evidence"))
    toxic = [bytes(r.word) for r in typical.where(F.col("evidence") >= float(least)).orderBy("evidence", "word").collect()]
    common = counts.where((F.col("o") >= ORDINARY_SHARE * n_ordinary) & (F.col("o") > 0) & (F.col("word") != F.lit(b""))).orderBy("o", "word").select("word").collect()
    chosen = set(toxic)
    ordinary = [word for r in common if (word := bytes(r.word)) not in chosen]
    return _GAP.join([b"", *toxic, _CARRIER]), _GAP.join([b"", *ordinary, _CARRIER])


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Dictionaries and calibration from a bounded sample of labelled rows (doc_id, text, label 0 or 1).

    Three quarters of the sample train the dictionaries, the rest sets the weights.
    Without rows of both classes every score is the share of toxic rows; without any rows it is 0.
    """
    sample = labelled.where("label in (0, 1)").withColumn("text", F.coalesce("text", F.lit("")))
    part = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4))
    model = ToxicityModel(*_contents(saved(_word_counts(sample.where(part > 0)))))
    held = sample.where(part == 0)
    rows = window_gains(held, model).join(held.select("doc_id", "label").distinct(), "doc_id").select("features", "label").toPandas()
    model.weights = _logistic(np.array(rows["features"].tolist(), float).reshape(len(rows), 3 * len(GAINS)), rows["label"].to_numpy(float))
    return model


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, steps: int = 50) -> tuple[float, ...]:
    """Weights of a ridge-penalised logistic regression, the intercept last, by Newton's method."""
    if not len(y):
        return ()
    x = np.column_stack([x, np.ones(len(x))])
    w, penalty = np.zeros(x.shape[1]), np.diag([ridge] * (x.shape[1] - 1) + [1e-3])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (p - y) + penalty @ w)
    return tuple(w.tolist())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (0 to 1) of every document row; a null text is scored as an empty one."""
    *weights, constant = model.weights or (-np.inf,)
    total = F.lit(float(constant))
    for i, w in enumerate(weights):
        total = total + F.col("features")[i] * w
    return window_gains(docs, model).select("doc_id", (1 / (1 + F.exp(-total))).alias("score"))


def without_toxic(docs: DataFrame, model: ToxicityModel, *, text: str = "text", least: float = 0.5) -> DataFrame:
    """The document rows, with their own columns, whose score is below ``least``."""
    *weights, constant = model.weights or (-np.inf,)
    limit = np.log(least / (1 - least)) - constant

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = Gains(model)
        for batch in blocks(batches, text):
            texts = batch.column(batch.schema.get_field_index(text)).to_pylist()
            keep = [not weights or float(np.dot(weights, gains.features(t))) < limit for t in texts]
            yield batch.filter(pa.array(keep, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
