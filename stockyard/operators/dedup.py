"""Keeping the first row of each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def deduplicate(df: DataFrame, partition_by: Sequence[str | Column], order_by: Sequence[str | Column]) -> DataFrame:
    """Keep the first row of each ``partition_by`` key under ``order_by``.

    Keys may be expressions. NULLs in the key equal each other and NaN equals
    NaN, so rows holding NULLs are kept, never lost; ties on the whole order
    are broken arbitrarily, so pass a unique tie-breaker for a repeatable
    result. ``row_number() == 1`` lets Spark insert a per-partition group limit
    before the shuffle, so duplicates are dropped early. Applying it again
    changes nothing.
    """
    keys = [F.col(k) if isinstance(k, str) else k for k in partition_by]
    order = [F.col(o) if isinstance(o, str) else o for o in order_by]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
