"""Generic tests: each returns a DataFrame of violations; empty means the test passes.

``group_by`` lists grouping columns; a NULL group key forms a group of its own.
Aggregating tests aggregate partially before their shuffle, so a hot group
costs one partial row per partition.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockyard.operators.ordered import with_neighbour, with_previous


def _c(x) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(x)


def _grouped(df: DataFrame, group_by: Sequence[str]):
    return df.groupBy(*group_by) if group_by else df.groupBy()


def score(found: DataFrame) -> Column:
    """How far a test that returned ``found`` is from passing, as one aggregate; 0 passes.

    Row-count comparisons score the sum of their differences; ``equality`` its rows and
    by how much one side outweighs the other; every other test the rows it returned.
    """
    rows = F.count(F.lit(1))
    if "diff" in found.columns:
        return F.coalesce(F.sum("diff"), F.lit(0)).cast("bigint")
    if "which_diff" in found.columns:
        return rows + F.abs(2 * F.count_if(F.col("which_diff") == "a_minus_b") - rows)
    return rows


def accepted_range(df: DataFrame, column: str, min_value=None, max_value=None, inclusive: bool = True) -> DataFrame:
    """Rows whose value lies outside the bounds; NULL passes. A bound may be a
    number or a Column. NaN is above every number."""
    c = F.col(column)
    bad = F.lit(False)
    if min_value is not None:
        bad = bad | ((c < _c(min_value)) if inclusive else (c <= _c(min_value)))
    if max_value is not None:
        bad = bad | ((c > _c(max_value)) if inclusive else (c >= _c(max_value)))
    return df.where(c.isNotNull() & bad)


def at_least_one(df: DataFrame, column: str, group_by: Sequence[str] = ()) -> DataFrame:
    """Each group (or the table) in which ``column`` has no non-NULL value, with its row count."""
    out = _grouped(df, group_by).agg(
        F.count(F.col(column)).alias("_n"), F.count(F.lit(1)).alias("row_count")
    )
    return out.where((F.col("_n") == 0) & (F.col("row_count") > 0)).select(*group_by, "row_count")


def _frequencies(df: DataFrame, column: str, name: str) -> DataFrame:
    return df.groupBy(F.col(column).alias(name)).agg(F.count(F.lit(1)).alias("num_rows"))


def cardinality_equality(df: DataFrame, column: str, to: DataFrame, field: str) -> DataFrame:
    """(value, num_rows) pairs found in one column's frequency table but not the other's.

    Both frequency tables are stacked and grouped once more on the pair; a pair
    seen on only one side is a difference. NULL counts as a value.
    """
    a = _frequencies(df, column, column).withColumn("_side", F.lit(1))
    b = _frequencies(to, field, column).withColumn("_side", F.lit(2))
    pairs = a.unionByName(b).groupBy(column, "num_rows").agg(F.count(F.lit(1)).alias("_sides"))
    return pairs.where(F.col("_sides") == 1).select(column, "num_rows")


def _side_counts(df: DataFrame, compare: DataFrame, group_by: Sequence[str]) -> DataFrame:
    a = df.select(*group_by, F.lit(1).alias("_a"), F.lit(0).alias("_b"))
    b = compare.select(*group_by, F.lit(0).alias("_a"), F.lit(1).alias("_b"))
    return _grouped(a.unionByName(b), group_by).agg(
        F.sum("_a").cast("bigint").alias("_count_a"), F.sum("_b").cast("bigint").alias("_count_b")
    )


def equal_rowcount(df: DataFrame, compare: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Both row counts per group and their absolute difference.

    Groups match null-safely and a group missing on one side counts 0 there;
    the rows are stacked and counted in one grouping rather than joined. The
    score is the sum of ``diff``; the test passes when it is 0.
    """
    c = _side_counts(df, compare, group_by)
    return c.select(
        *group_by,
        F.coalesce("_count_a", F.lit(0)).alias("count_a"),
        F.coalesce("_count_b", F.lit(0)).alias("count_b"),
        F.abs(F.coalesce("_count_a", F.lit(0)) - F.coalesce("_count_b", F.lit(0))).alias("diff"),
    )


def fewer_rows_than(df: DataFrame, compare: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Per group: the excess when ``df`` has more rows, 1 when equal, else 0."""
    c = _side_counts(df, compare, group_by)
    a = F.coalesce("_count_a", F.lit(0))
    b = F.coalesce("_count_b", F.lit(0))
    diff = F.when(a > b, a - b).when(a == b, F.lit(1)).otherwise(F.lit(0)).cast("bigint")
    return c.select(*group_by, a.alias("row_count"), b.alias("compare_row_count"), diff.alias("diff"))


def equality(df: DataFrame, compare: DataFrame, compare_columns: Sequence[str] | None = None) -> DataFrame:
    """Symmetric set difference on ``compare_columns``, tagged in ``which_diff``.

    Repeats count once and NULL equals NULL. Both sides are stacked and grouped
    once on the compared columns.
    """
    cols = list(compare_columns or df.columns)
    a = df.select(*cols, F.lit(True).alias("_in_a"), F.lit(False).alias("_in_b"))
    b = compare.select(*cols, F.lit(False).alias("_in_a"), F.lit(True).alias("_in_b"))
    g = a.unionByName(b).groupBy(*cols).agg(F.max("_in_a").alias("_a"), F.max("_in_b").alias("_b"))
    return g.where(F.col("_a") != F.col("_b")).select(
        F.when(F.col("_a"), F.lit("a_minus_b")).otherwise(F.lit("b_minus_a")).alias("which_diff"), *cols
    )


def expression_is_true(df: DataFrame, expression: str | Column, column_name: str | None = None) -> DataFrame:
    """Rows for which the predicate is false; an unknown (NULL) result passes.

    With ``column_name``, ``expression`` is a suffix such as '>= 1'.
    """
    if column_name is not None:
        if not isinstance(expression, str):
            raise TypeError("with column_name the expression must be SQL text")
        pred = F.expr(f"`{column_name}` {expression}")
    else:
        pred = F.expr(expression) if isinstance(expression, str) else expression
    return df.where(~pred)


def mutually_exclusive_ranges(
    df: DataFrame,
    lower_bound_column: str,
    upper_bound_column: str,
    partition_by: Sequence[str] = (),
    gaps: str = "allowed",
    zero_length_range_allowed: bool = False,
) -> DataFrame:
    """Ranges that are malformed or clash with the next range of their partition.

    Rows are ordered by lower then upper bound, NULL first. A row fails unless
    lower < upper (<= when zero-length ranges are allowed) and, unless it is
    the last row, upper against the next lower bound is <= (gaps 'allowed'),
    = ('not_allowed') or < ('required'). Any NULL comparison fails. Without
    ``partition_by`` the whole table is ordered in ranges, in many tasks; with it each
    partition is sorted in one task, so it should name an entity with its periods.
    """
    ops = {"allowed": lambda u, n: u <= n, "not_allowed": lambda u, n: u == n, "required": lambda u, n: u < n}
    if gaps not in ops:
        raise ValueError("gaps must be 'allowed', 'not_allowed' or 'required'")
    lo, hi = F.col(lower_bound_column), F.col(upper_bound_column)
    if partition_by:
        in_order = Window.partitionBy(*partition_by).orderBy(lo.asc_nulls_first(), hi.asc_nulls_first())
        ordered = df.withColumn("_next", F.lead(F.struct(lo.alias("value"))).over(in_order))
    else:
        ordered = with_neighbour(df, lower_bound_column, "_next", following=True, then_by=[upper_bound_column])
    well_formed = F.coalesce((lo <= hi) if zero_length_range_allowed else (lo < hi), F.lit(False))
    fits = F.col("_next").isNull() | F.coalesce(ops[gaps](hi, F.col("_next.value")), F.lit(False))
    return ordered.where(~(well_formed & fits)).select(*df.columns)


def not_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """The distinct forbidden values present in ``column``, as ``value_field``."""
    c = F.col(column)
    return df.where(c.isin(list(values))).select(c.alias("value_field")).distinct()


def not_constant(df: DataFrame, column: str, group_by: Sequence[str] = ()) -> DataFrame:
    """Groups in which ``column`` holds exactly one distinct non-NULL value, with that value.

    Distinct (group, value) pairs are formed first, so a hot group reaches the
    final grouping as one row per value.
    """
    pairs = df.select(*group_by, column).where(F.col(column).isNotNull()).distinct()
    counted = _grouped(pairs, group_by).agg(F.count(F.lit(1)).alias("_n"), F.min(column).alias(column))
    return counted.where(F.col("_n") == 1).select(*group_by, column)


def not_empty_string(df: DataFrame, column: str, trim_whitespace: bool = True) -> DataFrame:
    """Rows whose value is '' (after removing leading and trailing spaces); NULL passes."""
    c = F.col(column)
    v = F.trim(c) if trim_whitespace else c
    return df.where(v == F.lit(""))


def not_null_proportion(
    df: DataFrame, column: str, at_least: float, at_most: float = 1.0, group_by: Sequence[str] = ()
) -> DataFrame:
    """Groups whose share of non-NULL values lies outside ``[at_least, at_most]``."""
    share = (F.count(F.col(column)) / F.count(F.lit(1))).alias("not_null_share")
    out = _grouped(df, group_by).agg(share)
    s = F.col("not_null_share")
    return out.where((s < F.lit(at_least)) | (s > F.lit(at_most))).select(*group_by, "not_null_share")


_UNITS = {"second", "minute", "hour", "day", "week", "month", "quarter", "year"}


def recency(
    df: DataFrame,
    field: str,
    datepart: str,
    interval: int,
    *,
    as_of: dt.datetime,
    ignore_time_component: bool = False,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Groups whose newest ``field`` is older than ``as_of`` minus ``interval`` datepart units.

    ``as_of`` is fixed by the caller so results repeat. NULL newest values fail;
    empty input returns nothing.
    """
    if datepart not in _UNITS:
        raise ValueError(f"datepart must be one of {sorted(_UNITS)}")
    moment = as_of if as_of.tzinfo else as_of.replace(tzinfo=dt.timezone.utc)
    threshold = F.timestamp_add(datepart.upper(), F.lit(-interval), F.lit(moment))
    value = F.col(field)
    if ignore_time_component:
        value = F.to_date(value)
        threshold = F.to_date(threshold)
    out = _grouped(df, group_by).agg(F.max(value).alias("most_recent"), F.count(F.lit(1)).alias("_rows"))
    out = out.withColumn("threshold", threshold)
    recent = F.col("most_recent")
    return out.where((F.col("_rows") > 0) & (recent.isNull() | (recent < F.col("threshold")))).select(
        *group_by, "most_recent", "threshold"
    )


def relationships_where(
    df: DataFrame,
    column: str,
    to: DataFrame,
    field: str,
    from_condition: str | Column | None = None,
    to_condition: str | Column | None = None,
) -> DataFrame:
    """Child rows (after ``from_condition``) whose non-NULL key has no parent
    (after ``to_condition``). One row per child row."""
    child = df.where(F.col(column).isNotNull())
    if from_condition is not None:
        child = child.where(from_condition)
    parent = to
    if to_condition is not None:
        parent = parent.where(to_condition)
    keys = parent.select(F.col(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    return child.join(keys, F.col(column) == F.col("_parent_key"), "left_anti")


def sequential_values(
    df: DataFrame,
    column: str,
    interval: int = 1,
    datepart: str | None = None,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Rows whose value is not the previous value (in ascending order) plus ``interval``.

    With ``datepart`` the step is ``interval`` units of time. The first row of
    each group passes; repeated values fail. The whole-table order is computed
    in ranges (see ``stockyard.operators.ordered``), never in one task.
    """
    prev_name = f"previous_{column}"
    withprev = with_previous(df.select(*group_by, column), column, group_by)
    prev = F.col(prev_name)
    expected = F.timestamp_add(datepart.upper(), F.lit(interval), prev) if datepart else prev + F.lit(interval)
    return withprev.where(F.col(column) != expected).select(*group_by, column, prev_name)


def unique_combination_of_columns(df: DataFrame, combination_of_columns: Sequence[str]) -> DataFrame:
    """Combinations that occur in more than one row, with ``n_records``; NULLs group together."""
    cols = list(combination_of_columns)
    return (
        df.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )
