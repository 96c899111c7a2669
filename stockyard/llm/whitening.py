"""Whitening of embeddings along their strongest directions.

The directions are eigenvectors of the covariance, found by subspace iteration: a
block of vectors is multiplied with the covariance again and again, and a Chebyshev
polynomial of the covariance damps the part of the spectrum that is not wanted. The
covariance itself is never formed. Each multiplication is one pass over the centred
vectors on the executors, X'(XQ), which returns one small matrix whatever the number of
vectors. After each polynomial the block is orthogonalised, and the eigenvectors of the
covariance within the block are read off (Rayleigh-Ritz). The search ends when every
wanted vector q with its value e is certified by |Vq - eq| being close to zero.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.session import shared_root

COMPONENTS = 8
SPARE_VECTORS = 24
MAX_DEGREE = 16
MAX_GROWTH = 1e8
TOLERANCE = 1e-12
MAX_ROUNDS = 60
ROWS_PER_BLOCK = 4096


@dataclass(frozen=True)
class Whitening:
    """Directions (columns of unit length) by falling variance, and what the fit found out about them."""

    rows: int
    sums: np.ndarray  # per dimension
    directions: np.ndarray  # dimensions x components
    variances: np.ndarray  # per component
    total_variance: float
    identity_error: float  # largest entry of the whitened covariance minus the identity


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def same_length(vectors: DataFrame, vector: str) -> DataFrame:
    """The rows whose ``vector`` has the most common length above zero; ties go to the longer one."""
    sizes = vectors.where(F.size(vector) > 0).groupBy(F.size(vector).alias("size")).count()
    top = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    return vectors.where(F.size(vector) == (top["size"] if top else -1))


def column_sums(vectors: DataFrame, vector: str) -> tuple[int, np.ndarray]:
    """Number of rows and sum per dimension; sums of whole numbers are exact up to 2**53."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, sums = 0, None
        for batch in batches:
            if len(batch):
                part = _matrix(batch[vector]).sum(axis=0)
                rows, sums = rows + len(batch), part if sums is None else sums + part
        if sums is not None:
            yield pd.DataFrame({"i": np.arange(len(sums)), "rows": rows, "value": sums})

    parts = vectors.select(vector).mapInPandas(add, "i int, rows long, value double")
    sums = parts.groupBy("i").agg(F.sum("rows").alias("rows"), F.sum("value").alias("value")).orderBy("i").toPandas()
    return (int(sums.rows[0]), sums.value.to_numpy()) if len(sums) else (0, np.zeros(0))


def centred_blocks(vectors: DataFrame, vector: str, mean: np.ndarray) -> DataFrame:
    """Blocks of up to ``ROWS_PER_BLOCK`` centred vectors as packed doubles, written to the checkpoint folder."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), ROWS_PER_BLOCK):
                centred = _matrix(batch[vector].iloc[start : start + ROWS_PER_BLOCK]) - mean
                yield pd.DataFrame({"block": [centred.tobytes()]})

    return vectors.select(vector).mapInPandas(pack, "block binary").checkpoint()


def times_covariance(blocks: DataFrame, q: np.ndarray, rows: int) -> np.ndarray:
    """The covariance times ``q``, in one pass over the centred blocks.

    Tasks add up their own products and Spark adds those of all tasks, so the driver
    gets one number per dimension and column of ``q``.
    """

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            for packed in batch.block:
                x = np.frombuffer(packed).reshape(-1, len(q))
                part = x.T @ (x @ q)
                total = part if total is None else total + part
        if total is not None:
            yield pd.DataFrame({"i": np.arange(q.size), "value": total.ravel()})

    added = blocks.mapInPandas(multiply, "i int, value double").groupBy("i").agg(F.sum("value").alias("value")).toPandas()
    return added.sort_values("i").value.to_numpy().reshape(q.shape) / rows


def fit(vectors: DataFrame, vector: str, *, components: int = COMPONENTS, seed: int = 1) -> Whitening:
    """The whitening of column ``vector``: arrays of finite numbers, all of one length.

    Directions without variance are left out, so there may be fewer than ``components``
    and there are none for an empty table or when all vectors are equal.
    """
    shared_root(vectors.sparkSession)
    rows, sums = column_sums(vectors, vector)
    none = Whitening(rows, sums, np.zeros((len(sums), 0)), np.zeros(0), 0.0, 0.0)
    if not rows:
        return none
    blocks = centred_blocks(vectors, vector, sums / rows)

    def covariance(q: np.ndarray) -> np.ndarray:
        return times_covariance(blocks, q, rows)

    total = _total_variance(blocks, rows)
    if not total > 0:
        return none
    size = min(len(sums), components + SPARE_VECTORS)
    start = np.random.default_rng(seed).standard_normal((len(sums), size))
    values, q = strongest(covariance, np.linalg.qr(start)[0], min(components, size))
    kept = values > 1e-12 * total
    values, q = values[kept], q[:, kept]
    if not len(values):
        return none
    scaled = q / np.sqrt(values)
    error = np.abs(scaled.T @ covariance(scaled) - np.eye(len(values))).max()
    return Whitening(rows, sums, q, values, total, float(error))


def _total_variance(blocks: DataFrame, rows: int) -> float:
    def squares(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"s": [float((np.frombuffer(b) ** 2).sum()) for b in batch.block]})

    return (blocks.mapInPandas(squares, "s double").agg(F.sum("s")).first()[0] or 0.0) / rows


def strongest(covariance, q: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues and their vectors, from an orthonormal first guess ``q``.

    ``covariance(q)`` multiplies with a symmetric matrix that has no negative eigenvalue.
    """
    for _ in range(MAX_ROUNDS):
        product = covariance(q)
        values, turn = np.linalg.eigh(q.T @ product)
        values, turn = values[::-1], turn[:, ::-1]
        q, product = q @ turn, product @ turn
        error = np.linalg.norm(product[:, :wanted] - q[:, :wanted] * values[:wanted], axis=0).max()
        if error <= TOLERANCE * values[0]:
            return values[:wanted], q[:, :wanted]
        # Values from 0 to the block's smallest are damped; the polynomial grows quickly beyond.
        half = max(values[-1], TOLERANCE * values[0]) / 2
        growth = math.acosh(max(values[0] / half - 1, 1 + 1e-9))
        degree = max(1, min(MAX_DEGREE, int(math.log(MAX_GROWTH) / growth)))
        before, now = q, product / half - q
        for _ in range(degree - 1):
            before, now = now, 2 * (covariance(now) / half - now) - before
        q = np.linalg.qr(now)[0]
    raise ArithmeticError(f"no certified directions after {MAX_ROUNDS} rounds; the error is {error:g}")


def whitened(model: Whitening, vector: str) -> Column:
    """The coordinates of column ``vector`` along the model's directions, each scaled to variance 1."""
    mean, scaled = model.sums / max(model.rows, 1), model.directions / np.sqrt(model.variances)

    @F.pandas_udf("array<double>")
    def coordinates(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for vectors in batches:
            yield pd.Series(list((_matrix(vectors) - mean) @ scaled) if len(vectors) else [], dtype=object)

    return coordinates(F.col(vector))
