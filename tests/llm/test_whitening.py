"""Whitening against a dense eigendecomposition of the covariance."""

import numpy as np
import pytest

from lakestar.llm import blocks
from lakestar.llm.queries import whitened_embeddings
from lakestar.llm.whitening import fit_whitening, leading, whiten

POINTS = "vec_id long, vector array<long>"


@pytest.mark.parametrize(
    "values",
    [
        np.linspace(1, 2, 40), 0.7 ** np.arange(40), np.r_[1e9, np.linspace(1, 1.5, 39)], np.r_[5.0, 3.0, np.zeros(38)],
        np.r_[np.ones(10), np.full(30, 0.5)], np.array([3.0, 2.0]), np.array([4.0]), np.r_[1e6, 1e3, 1.0, np.full(50, 1e-3)],
    ],
    ids=["flat", "falling", "spike", "low rank", "equal", "two", "one", "steps"],
)
def test_leading_components_of_any_spectrum(values):
    width, count = len(values), min(8, len(values))
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((width, width)))[0]
    v = (turn * values) @ turn.T
    found, q, w = leading(lambda block: v @ block, width, count)
    assert np.allclose(found, np.sort(values)[::-1][:count], rtol=0, atol=1e-12 * values.max())
    assert np.allclose(q.T @ q, np.eye(count), atol=1e-12)
    assert np.abs(v @ q - q * found).max() < 1e-11 * values.max()


def dense(vectors: list[list[int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    own = np.unique(np.array(vectors), axis=0)
    centred = own - own.mean(axis=0)
    values, q = np.linalg.eigh(centred.T @ centred / len(own))
    return own, values[::-1], q[:, ::-1]


def test_whitened_rows(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((300, 24)) @ rng.standard_normal((24, 24)) * 50 + 1e6).astype(int).tolist()
    vectors += [vectors[0]] * 150  # one vector holds a third of all rows
    rows = list(enumerate(vectors)) + [(None, vectors[5]), (900, None), (901, []), (902, [1, 2])]
    points = spark.createDataFrame(rows, POINTS).selectExpr("*", "'x' as component").repartition(5)
    model = fit_whitening(points, components=6)
    own, values, q = dense(vectors)
    found = whiten(points, model).collect()
    assert model.n == 300 and model.identity_error < 1e-12 and len(found) == 451 * 6
    assert np.allclose(model.variances, values[:6], rtol=1e-12)
    want = (np.array(vectors) - own.mean(axis=0)) @ q[:, :6] / np.sqrt(values[:6])
    signs = np.sign((q[:, :6] * model.vectors).sum(axis=0))
    sums = own.sum(axis=0).tolist()
    for r in found:
        k = 5 if r.vec_id is None else r.vec_id
        assert r.whitened * signs[r.component - 1] == pytest.approx(want[k, r.component - 1], abs=1e-9)
        assert r.deviation == sum((300 * x - s) ** 2 for x, s in zip(vectors[k], sums, strict=True))


def test_many_partitions_are_summed_in_groups(spark, monkeypatch):
    monkeypatch.setattr(blocks, "SUMS", 2)
    vectors = [[i % 7, i % 11, i % 13] for i in range(500)]
    model = fit_whitening(spark.createDataFrame(list(enumerate(vectors)), POINTS).repartition(9))
    assert np.allclose(model.variances, dense(vectors)[1], rtol=1e-12)


def test_large_deviations_are_exact_or_null(spark):
    rows = [(0, [0, 0]), (1, [1 << 30, 5]), (2, [1 << 31, 3]), (3, [1 << 32, 9])]
    points = spark.createDataFrame(rows, POINTS)
    sums = [sum(v[i] for _, v in rows) for i in (0, 1)]
    exact = {i: sum((4 * x - s) ** 2 for x, s in zip(v, sums, strict=True)) for i, v in rows}
    found = {r.vec_id: r.deviation for r in whiten(points, fit_whitening(points)).collect()}
    assert found == {i: d if d < 1 << 63 else None for i, d in exact.items()} and None in found.values() and any(found.values())


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [4, 5]), (2, [4, 5])]], ids=["empty", "null", "equal"])
def test_vectors_that_do_not_vary(spark, rows):
    assert fit_whitening(spark.createDataFrame(rows, POINTS)) is None


def test_job_leaves_out_broken_embeddings(spark, tmp_path):
    # Made-up embeddings, among them broken ones.
    rows = [(i, [i * 0.3, (i * i) % 7 * 0.11]) for i in range(20)]
    broken = [(50, None), (51, [None, 1.0]), (52, [float("nan"), 1.0]), (53, [1.0, float("-inf")]), (54, [1e30, 1.0]), (55, [])]
    spark.createDataFrame(rows + broken, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = whitened_embeddings(spark, str(tmp_path)).collect()
    assert sorted((r.vec_id, r.component) for r in found) == [(i, c) for i in range(20) for c in (1, 2)]
    assert sum({r.component: r.explained for r in found}.values()) == pytest.approx(1)
