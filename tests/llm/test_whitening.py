"""Whitening against eigenvectors of the full covariance matrix."""

import math
import os

import numpy as np
import pytest

from stockyard.llm import jobs, whitening

SCHEMA = "id long, x array<double>, i int"


def vectors(spark, x):
    return spark.createDataFrame([(i, [float(c) for c in row], 7) for i, row in enumerate(x)], SCHEMA)


def dense(x):
    values, q = np.linalg.eigh(np.cov(np.asarray(x, float).T, bias=True))
    return values[::-1], q[:, ::-1]


@pytest.mark.parametrize("spectrum", ["flat", "steep"])
def test_directions_equal_the_full_decomposition(spark, spectrum):
    rng = np.random.default_rng(3)
    scale = np.ones(50) if spectrum == "flat" else 2.0 ** -np.arange(50)
    x = rng.standard_normal((400, 50)) * scale + 1000
    model = whitening.fit(vectors(spark, x), "x", components=5)
    values, q = dense(x)
    assert np.allclose(model.variances, values[:5], rtol=1e-9)
    assert np.allclose(np.abs((model.directions * q[:, :5]).sum(axis=0)), 1, atol=1e-9)
    assert model.identity_error < 1e-9 and math.isclose(model.total_variance, values.sum(), rel_tol=1e-9)
    out = vectors(spark, x).select(whitening.whitened(model, "x").alias("w"), "i").toPandas()
    assert np.allclose(np.cov(np.stack(out.w).T, bias=True), np.eye(5), atol=1e-8)


def test_tables_without_variance(spark):
    assert whitening.fit(vectors(spark, np.zeros((0, 3))), "x").rows == 0
    assert whitening.fit(vectors(spark, np.ones((4, 3))), "x").directions.shape == (3, 0)
    line = whitening.fit(vectors(spark, [[0, 0], [2, 2], [2, 2]]), "x")
    assert line.directions.shape == (2, 1) and np.allclose(np.abs(line.directions[:, 0]), math.sqrt(0.5))


def test_embeddings_with_odd_rows(spark, tmp_path):
    rng = np.random.default_rng(1)
    good = [(i, [float(c) for c in rng.standard_normal(3)]) for i in range(20)]
    odd = [(50, None), (51, []), (52, [1.0, None, 2.0]), (53, [1.0, float("nan"), 2.0]), (54, [1.0, 2.0]), good[0], (None, good[1][1])]
    frame = spark.createDataFrame([(*r, 1) for r in good + odd], "vec_id long, embedding array<float>, component int")
    frame.write.parquet(os.path.join(tmp_path, "embeddings.parquet"))
    got = jobs.whitened_embeddings(spark, str(tmp_path)).toPandas()
    kept = good + odd[-2:]
    assert len(got) == 3 * len(kept) and set(got.n) == {len(kept)} and got.identity_error.max() < 1e-9
    x = [[math.floor(1024 * float(np.float32(c))) + 100_000 for c in v] for _, v in kept]
    sums = [sum(c) for c in zip(*x)]
    expected = {sum((len(x) * c - s) ** 2 for c, s in zip(row, sums)) for row in x}
    assert set(got.deviation) == expected
    frame.limit(0).write.parquet(os.path.join(tmp_path, "none", "embeddings.parquet"))
    assert jobs.whitened_embeddings(spark, os.path.join(tmp_path, "none")).count() == 0
