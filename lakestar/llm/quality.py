"""Quality classifier by positive-unlabelled learning.

Trusted good documents are the positives; ordinary web text, of which an unknown
share is good as well, is unlabelled.  A small network over surface features of the
whole text minimises the non-negative unbiased risk

    prior * E_pos[l(g)] + max(0, E_unl[l(-g)] - prior * E_pos[l(-g)])

with the logistic loss l; the prior, the share of good documents in the unlabelled
text, is estimated first.  No negative labels are used.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestar.llm.blocks import arrow_type, blocks, spark_schema

_KINDS = np.zeros(256, np.int64)  # letters and bytes beyond ASCII are 0
for _kind, _bytes in enumerate((range(65, 91), range(48, 58), b" \t\r\n\v\f", b".,;:'\"()-?!", [b for b in range(128) if not chr(b).isalnum() and chr(b) not in " \t\r\n\v\f.,;:'\"()-?!"]), 1):
    _KINDS[list(_bytes)] = _kind


def text_features(text: str) -> list[float]:
    """Surface features of a whole text, each of about unit size."""
    data = np.frombuffer(text.encode(), np.uint8)
    kinds = np.bincount(_KINDS[data], minlength=6) / max(1, len(data))
    words, lines = text.split(), text.split("\n")
    counts = Counter(words)
    n = max(1, len(words))
    repeated = sum(len(line) * (c - 1) for line, c in Counter(lines).items()) / max(1, len(text))
    bare = sum(c for w, c in counts.items() if not any(map(str.isalnum, w))) / n
    marked = sum(c for w, c in counts.items() if len(w) > 1 and not w[-1].isalnum() and not w[-2].isalnum()) / n
    return [
        *(kinds * 4).tolist(),
        len(text) / n / 8,
        len(counts) / n,
        counts.most_common(1)[0][1] / n if counts else 0.0,
        repeated,
        bare,
        marked,
        np.log1p(len(words)) / 8,
        n / max(1, len(lines)) / 64,
    ]


@dataclass
class QualityModel:
    """Feature scaling, one hidden layer, and the prior that was estimated."""

    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    out: np.ndarray
    prior: float

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_forward(self._scaled(x), self.hidden, self.out)[1], -30, 30)))

    def _scaled(self, x: np.ndarray) -> np.ndarray:
        return _scaled(x, self.mean, self.scale)


def _scaled(x: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    return np.column_stack([np.clip((x - mean) / scale, -6, 6), np.ones(len(x))])


def _forward(x: np.ndarray, hidden: np.ndarray, out: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inner = np.column_stack([np.tanh(x @ hidden), np.ones(len(x))])
    return inner, inner @ out


def class_prior(positive: np.ndarray, unlabelled: np.ndarray, least: float = 0.5) -> float:
    """Share of positives among the unlabelled, from the scores of a classifier that tells the two sets apart.

    Above any threshold the unlabelled set holds at least prior * (the positives' share
    there); the smallest ratio over thresholds that keep enough positives is the
    estimate, with an allowance for the chance error of small samples.
    """
    if not len(positive) or not len(unlabelled):
        return 0.5
    at = np.quantile(positive, np.linspace(0, 1 - least, 50))
    chance = (len(unlabelled) ** -0.5 + len(positive) ** -0.5) / 2
    shares = [(unlabelled >= t).mean() / (positive >= t).mean() for t in at]
    return float(np.clip(min(shares) + chance, 0.01, 0.95))


def _train(positive: np.ndarray, unlabelled: np.ndarray, prior: float | None, seed: int = 7, units: int = 24, steps: int = 1500, rate: float = 0.01) -> tuple[np.ndarray, np.ndarray]:
    """Weights that minimise the non-negative risk by Adam; without a prior, those that tell the two sets apart."""
    rng = np.random.default_rng(seed)
    weights = [rng.normal(0, positive.shape[1] ** -0.5, (positive.shape[1], units)), rng.normal(0, units**-0.5, units + 1)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        p, u = (x[rng.integers(0, len(x), 1024)] for x in (positive, unlabelled))
        (hp, gp), (hu, gu) = _forward(p, *weights), _forward(u, *weights)
        yes_p, yes_u = (1 / (1 + np.exp(-np.clip(g, -30, 30))) for g in (gp, gu))
        # Derivatives of the mean logistic losses: l(g) has sigmoid(g) - 1, l(-g) has sigmoid(g).
        if prior is None:
            slope_p, slope_u = (yes_p - 1) / len(gp), yes_u / len(gu)
        else:
            negative = np.logaddexp(0, gu).mean() - prior * np.logaddexp(0, gp).mean()
            if negative >= 0:
                slope_p, slope_u = prior * ((yes_p - 1) - yes_p) / len(gp), yes_u / len(gu)
            else:  # the unbiased estimate has gone below zero: undo the overfitting that led there
                slope_p, slope_u = prior * yes_p / len(gp), -yes_u / len(gu)
        slopes = [np.zeros_like(w) for w in weights]
        for x, inner, slope in ((p, hp, slope_p), (u, hu, slope_u)):
            slopes[1] += inner.T @ slope
            slopes[0] += x.T @ (slope[:, None] * weights[1][:-1] * (1 - inner[:, :-1] ** 2))
        for i, slope in enumerate(slopes):
            slope = slope + 1e-4 * weights[i]
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.999 * second[i] + 0.001 * slope**2
            weights[i] = weights[i] - rate * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return weights[0], weights[1]


def fit_quality(positive: DataFrame, unlabelled: DataFrame) -> QualityModel | None:
    """A model from trusted good texts and unlabelled ones, both of bounded size; None if either is empty.

    Only the texts' features come to the driver.
    """
    p, u = (np.array([r.features for r in _features(x).select("features").toLocalIterator()]) for x in (positive, unlabelled))
    if not len(p) or not len(u):
        return None
    mean, scale = u.mean(0), u.std(0) + 1e-3
    p, u = _scaled(p, mean, scale), _scaled(u, mean, scale)
    apart = _train(p, u, None, units=8, steps=300)
    prior = class_prior(_forward(p, *apart)[1], _forward(u, *apart)[1])
    return QualityModel(mean, scale, *_train(p, u, prior), prior)


def _features(docs: DataFrame) -> DataFrame:
    docs = docs.select("doc_id", "text")
    schema = pa.schema([("doc_id", arrow_type(docs, "doc_id")), ("features", pa.list_(pa.float64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            yield pa.record_batch([batch.column(0), pa.array([text_features(t or "") for t in batch.column(1).to_pylist()], schema.field(1).type)], schema=schema)

    return docs.mapInArrow(run, spark_schema(schema))


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """doc_id and score (0 to 1, higher is better) of every document row.

    A null text is scored as an empty one; without a model every score is 0.5.
    """
    docs = docs.select("doc_id", "text")
    schema = pa.schema([("doc_id", arrow_type(docs, "doc_id")), ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            x = np.array([text_features(t or "") for t in batch.column(1).to_pylist()])
            yield pa.record_batch([batch.column(0), pa.array(model.score(x))], schema=schema)

    return docs.mapInArrow(run, spark_schema(schema)) if model else docs.select("doc_id", F.lit(0.5).alias("score"))
