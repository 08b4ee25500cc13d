"""Whitening against a dense eigendecomposition."""

import os

import numpy as np
import pytest

from basketlens.llm.jobs import whitened_embeddings
from basketlens.llm.whitening import leading_eigenpairs, whiten


def usable(rows):
    return [(i, v) for i, v in rows if v and all(c is not None and np.isfinite(c) for c in v)]


def dense(vectors, size):
    """Whole-number vectors, whitened ones and shares of variance."""
    x = np.floor(64 * np.array(vectors, float)).astype(np.int64) + 1_000_000
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    values, axes = values[::-1][:size], axes[:, ::-1][:, :size]
    return x, centred @ axes / np.sqrt(values), values / np.trace(centred.T @ centred / len(x))


def test_leading_pairs_of_uneven_spectra():
    rng = np.random.default_rng(2)
    turn = np.linalg.qr(rng.standard_normal((200, 200)))[0]
    for spectrum in (np.r_[1e8, 1e3, np.linspace(60, 1, 198)], np.linspace(1.1, 1, 200), np.r_[np.ones(100), np.zeros(100)]):
        matrix = turn * spectrum @ turn.T
        values, vectors = leading_eigenpairs(lambda q, m=matrix: m @ q, 200, 12)
        assert np.allclose(values, spectrum[:12], rtol=1e-9)
        assert np.allclose(matrix @ vectors, vectors * values, atol=1e-9 * spectrum[0])


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_job_equals_the_dense_solution(spark, data_dir, size):
    folder = os.path.join(data_dir, size)
    rows = usable(map(tuple, spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()))
    found = whitened_embeddings(spark, folder).toPandas()
    x, expected, shares = dense([v for _, v in rows], 32)
    assert len(found) == 32 * len(rows) and (found["n"] == len(rows)).all()
    table = found.pivot(index="vec_id", columns="component", values="whitened").loc[[i for i, _ in rows]].to_numpy()
    signs = np.sign((table * expected).sum(axis=0))
    assert np.allclose(table * signs, expected, atol=1e-8)
    assert np.allclose(found.groupby("component")["explained"].first(), shares, rtol=1e-9)
    assert found["identity_error"].nunique() == 1 and found["identity_error"][0] < 1e-9
    exact = dict(zip([i for i, _ in rows], ((x * len(x) - x.sum(axis=0)) ** 2).sum(axis=1).tolist(), strict=True))
    assert found.groupby("vec_id")["deviation"].first().to_dict() == exact


def test_unusable_vectors_and_flat_directions(spark):
    nan, inf = float("nan"), float("inf")
    good = [(i, [float(i % 5), float(i % 3), 7.0]) for i in range(30)]
    bad = [(100, None), (101, []), (102, [1.0, None, 2.0]), (103, [nan, 1.0, 1.0]), (104, [inf, 1.0, 1.0]), (105, [1.0, 2.0])]
    table = spark.createDataFrame([(i, v, 0) for i, v in good + bad + good[:1]], "vec_id long, embedding array<double>, n int")
    found = whiten(table).collect()
    assert sorted(r["vec_id"] for r in found) == [0, *range(30)]
    assert {len(r["whitened"]) for r in found} == {2}  # the third direction has no variance
    assert found[0]["identity_error"] < 1e-12
    assert [len(r["whitened"]) for r in whiten(table.where("vec_id = 3")).collect()] == [0]
    assert whiten(table.where("vec_id >= 100 and vec_id < 105")).count() == 0
