"""Exact top-k search by inner product with a vector-approximation file.

Vectors of whole numbers are gathered into blocks. A block also holds a quantised
copy of its vectors: one byte per component, the number of the cell it lies in.
A query first scans the cells, which bounds each inner product from above and
below. Exact vectors are then read in the order of their upper bounds, and the
search in a block ends when the kth exact result beats the next bound.

Query blocks meet candidate blocks over an equality join: each query block is
copied to every group of candidate blocks, so a task holds one pair of blocks at
a time whatever the size of the tables.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 8192
CELLS = 256
READ_AT_ONCE = 64


def whole_components(vector: Column, scale: float = 64.0) -> Column:
    """floor(scale * x) of each component; NULL for vectors that are NULL, empty or hold a NULL or non-finite one."""
    exact = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(exact, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite & (F.size(vector) > 0), F.transform(exact, lambda x: F.floor(x * scale).cast("long")))


def quantise(vectors: np.ndarray) -> tuple[int, int, np.ndarray]:
    """The lowest component, the width of the cells that span all components, and each one's cell number."""
    low = int(vectors.min())
    width = (int(vectors.max()) - low) // CELLS + 1
    return low, width, ((vectors - low) // width).astype(np.uint8)


def search_block(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    quantised: tuple[int, int, np.ndarray],
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query position, candidate id and exact score of each query's k best within one block.

    A candidate with the query's own id does not count. Ties go to the smaller id.
    """
    low, width, cells = quantised
    slack = (width - 1) * np.maximum(queries, 0).sum(axis=1), (width - 1) * np.minimum(queries, 0).sum(axis=1)
    scanned = queries.astype(np.float32) @ cells.T.astype(np.float32)
    at_corner = width * scanned.astype(np.float64) + low * queries.sum(axis=1, keepdims=True)
    # More than the products can be off in single precision.
    size = np.abs(queries).sum(axis=1).astype(np.float64)
    rounding = size * (width * CELLS * (queries.shape[1] + 4) * 2.0**-23 + abs(low) * 1e-9)
    who, what, scores = [], [], []
    for i, bounds in enumerate(at_corner):
        others = np.nonzero(ids != query_ids[i])[0]
        upper = bounds[others] + (slack[0][i] + rounding[i])
        if len(others) > k:
            # The kth largest lower bound already rules out most candidates.
            kth_lower = np.partition(upper, -k)[-k] - slack[0][i] + slack[1][i] - 2 * rounding[i]
            hopeful = np.nonzero(upper >= kth_lower)[0]
            others, upper = others[hopeful], upper[hopeful]
        order = np.argsort(-upper, kind="stable")
        others, upper = others[order], upper[order]
        best_ids, best = ids[:0], np.zeros(0, np.int64)
        for start in range(0, len(others), READ_AT_ONCE):
            if len(best) == k and best[-1] > upper[start]:
                break
            read = others[start : start + READ_AT_ONCE]
            best_ids = np.concatenate([best_ids, ids[read]])
            best = np.concatenate([best, vectors[read] @ queries[i]])
            top = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[top], best[top]
        who.append(np.full(len(best), i))
        what.append(best_ids)
        scores.append(best)
    return np.concatenate(who), np.concatenate(what), np.concatenate(scores)


def _blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Gather (id, v) rows of one length ``size`` into blocks of up to ``rows`` packed vectors."""

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: dict[int, list[pd.DataFrame]] = {}

        def packed(size: int) -> pd.DataFrame:
            part = pd.concat(waiting.pop(size))
            matrix = np.stack(part.v.to_numpy()).astype("<i8")
            low, width, cells = quantise(matrix)
            block = {"size": size, "ids": part.id.to_numpy("<i8").tobytes(), "packed": matrix.tobytes()}
            return pd.DataFrame([block | {"low": low, "width": width, "cells": cells.tobytes()}])

        for batch in batches:
            for start in range(0, len(batch), rows):
                for size, part in batch[start : start + rows].groupby("size"):
                    if sum(map(len, waiting.get(size, []))) + len(part) > rows:
                        yield packed(size)
                    waiting.setdefault(size, []).append(part)
        for size in list(waiting):
            yield packed(size)

    return vectors.mapInPandas(gather, "size int, ids binary, packed binary, low long, width long, cells binary")


def top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query.

    Both tables have ``id`` (long) and ``v`` (array of whole numbers, see
    ``whole_components``); other columns are ignored, and rows in which either is
    NULL take no part. Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``,
    ties going to the smaller id, fewer rows if there are fewer candidates. A query
    never meets candidates with its own id, nor vectors of another length. Of query
    rows that share an id the smallest vector counts; repeated candidates count one
    by one. Scores must fit into 64 bits.
    """
    usable = F.col("id").isNotNull() & F.col("v").isNotNull()
    sized = [F.col("id").cast("long").alias("id"), "v", F.size("v").alias("size")]
    asked = queries.where(usable).groupBy("id").agg(F.min("v").alias("v")).select(*sized)
    asked = _blocks(asked, QUERY_BLOCK).select("size", "ids", "packed")
    held = _blocks(candidates.where(usable).select(*sized), CANDIDATE_BLOCK)
    groups = candidates.sparkSession.sparkContext.defaultParallelism
    held = held.withColumn("group", F.pmod(F.xxhash64("ids"), F.lit(groups)))
    asked = asked.withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))))
    pairs = asked.withColumnsRenamed({"ids": "query_ids", "packed": "query_packed"}).join(held, ["group", "size"])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples(index=False):
                query_ids, ids = np.frombuffer(pair.query_ids, "<i8"), np.frombuffer(pair.ids, "<i8")
                vectors = np.frombuffer(pair.packed, "<i8").reshape(-1, pair.size)
                asked_for = np.frombuffer(pair.query_packed, "<i8").reshape(-1, pair.size)
                cells = np.frombuffer(pair.cells, np.uint8).reshape(-1, pair.size)
                quantised = pair.low, pair.width, cells
                who, what, scores = search_block(query_ids, asked_for, ids, vectors, quantised, k)
                yield pd.DataFrame({"query_id": query_ids[who], "id": what, "score": scores})

    found = pairs.drop("group").mapInPandas(search, "query_id long, id long, score long")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "id", "score")
