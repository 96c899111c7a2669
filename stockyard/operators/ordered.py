"""Sorted order over tables too large for one task.

A plain window over a whole table, or over one very large group, runs in a single
task. Here Spark first sorts the rows into ranges of about equal size and writes them to
the checkpoint folder with the number of their range, so every later task and retry sees
the same ranges. Windows then work range by range, and the first or last row of a range
takes its neighbour from a small table with one row per range and group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockyard.session import shared_root

ROWS_PER_RANGE = 100_000


def in_ranges(df: DataFrame, order_by: Sequence[str], ranges: int) -> DataFrame:
    """``df`` with ``_range``, the number of one of ``ranges`` ranges in ascending order, NULLs first.

    No row of a range comes after one of the next. Rows that are equal in the order
    share several ranges where they are many.
    """
    shared_root(df.sparkSession)
    order = [F.col(c).asc_nulls_first() for c in order_by]
    spread = df.withColumn("_arrival", F.monotonically_increasing_id()).repartitionByRange(ranges, *order, "_arrival")
    return spread.drop("_arrival").withColumn("_range", F.spark_partition_id()).checkpoint()


def with_neighbour(
    df: DataFrame,
    column: str,
    name: str,
    *,
    following: bool = False,
    then_by: Sequence[str] = (),
    group_by: Sequence[str] = (),
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """``df`` with struct ``name``, whose field ``value`` is ``column`` of the row before or ``following``.

    Rows are ordered by ``column``, ``then_by`` breaking ties, ascending with NULLs first
    and within ``group_by``. The struct is NULL for the first (or last) row of a group.
    """
    ranges = df.count() // rows_per_range
    order_by = [column, *then_by]
    split = df.withColumn("_group", F.struct(*group_by) if group_by else F.lit(0))
    split = in_ranges(split, order_by, ranges) if ranges > 1 else split.withColumn("_range", F.lit(0))
    step, outermost = (F.lead, F.min) if following else (F.lag, F.max)
    value = F.struct(F.col(column).alias("value"))
    within = Window.partitionBy("_range", "_group").orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
    near = split.withColumn(name, step(value).over(within))
    if ranges > 1:
        across = Window.partitionBy("_group").orderBy("_range")
        edges = split.groupBy("_range", "_group").agg(outermost(value).alias("_edge"))
        edges = edges.select("_range", "_group", step("_edge").over(across).alias("_edge"))
        near = near.join(edges, ["_range", "_group"]).withColumn(name, F.coalesce(name, "_edge"))
    return near.select(*df.columns, name)


def with_previous(
    df: DataFrame, column: str, group_by: Sequence[str] = (), *, rows_per_range: int = ROWS_PER_RANGE
) -> DataFrame:
    """Add ``previous_<column>``: the value before, in ascending order within ``group_by``; NULLs come first."""
    name = f"previous_{column}"
    near = with_neighbour(df, column, name, group_by=group_by, rows_per_range=rows_per_range)
    return near.withColumn(name, F.col(f"{name}.value"))


def with_number(
    df: DataFrame, column: str, name: str, *, group_by: Sequence[str] = (), rows_per_range: int = ROWS_PER_RANGE
) -> DataFrame:
    """``df`` with ``name``, the number of rows before each one in ascending order of ``column`` within ``group_by``.

    NULLs come first. Rows that are equal in ``column`` are numbered in any order.
    """
    ranges = df.count() // rows_per_range
    split = df.withColumn("_group", F.struct(*group_by) if group_by else F.lit(0))
    split = in_ranges(split, [column], ranges) if ranges > 1 else split.withColumn("_range", F.lit(0))
    within = Window.partitionBy("_range", "_group").orderBy(F.col(column).asc_nulls_first())
    numbered = split.withColumn(name, F.row_number().over(within).cast("long") - 1)
    if ranges > 1:
        earlier = Window.partitionBy("_group").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
        sizes = split.groupBy("_range", "_group").agg(F.count("*").alias("_size"))
        starts = sizes.select("_range", "_group", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start"))
        numbered = numbered.join(starts, ["_range", "_group"]).withColumn(name, F.col(name) + F.col("_start"))
    return numbered.select(*df.columns, name)
