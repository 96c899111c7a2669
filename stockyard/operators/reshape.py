"""Reshaping and generating operators."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stockyard.functions.columns import blank_to_null as _blank

_COMPARE = {
    "=": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "<>": lambda a, b: a != b,
    "<": lambda a, b: a < b,
    "<=": lambda a, b: a <= b,
    ">": lambda a, b: a > b,
    ">=": lambda a, b: a >= b,
}

_AGGREGATES = {
    "sum": F.sum,
    "count": F.count,
    "min": F.min,
    "max": F.max,
    "avg": F.avg,
    "mean": F.avg,
}


def pivot(
    df: DataFrame,
    group_by: Sequence[str],
    column: str,
    values: Sequence,
    *,
    agg: str | Callable[[Column], Column] = "sum",
    cmp: str = "=",
    prefix: str = "",
    suffix: str = "",
    then_value=1,
    else_value=0,
    distinct: bool = False,
) -> DataFrame:
    """One conditional aggregate per listed value, grouped by ``group_by``.

    Column ``prefix + value + suffix`` holds ``agg(CASE WHEN column <cmp> value
    THEN then_value ELSE else_value END)``. A group without matching rows gets the aggregate
    of ``else_value`` (0 for a sum), never NULL. ``agg`` is a name or any aggregate
    function of a column, such as ``F.stddev``. One grouping, one shuffle.
    """
    if cmp not in _COMPARE:
        raise ValueError(f"unsupported comparison {cmp!r}")
    if not callable(agg) and agg not in _AGGREGATES:
        raise ValueError(f"unsupported aggregate {agg!r}")
    if distinct and agg in ("sum", "count"):
        fn = F.sum_distinct if agg == "sum" else F.count_distinct
    elif distinct and agg not in ("min", "max"):
        raise ValueError(f"distinct is not supported with agg={agg!r}")
    else:
        fn = agg if callable(agg) else _AGGREGATES[agg]
    c = F.col(column)
    cols = []
    for v in values:
        expr = F.when(_COMPARE[cmp](c, F.lit(v)), F.lit(then_value)).otherwise(F.lit(else_value))
        name = f"{prefix}{v}{suffix}"
        cols.append(fn(expr).alias(name))
    return df.groupBy(*group_by).agg(*cols)


def unpivot(
    df: DataFrame,
    *,
    cast_to: str = "string",
    exclude: Sequence[str] = (),
    remove: Sequence[str] = (),
    field_name: str = "field_name",
    value_name: str = "value",
) -> DataFrame:
    """Wide to long. ``exclude`` columns are kept as identifiers, ``remove``
    columns are dropped, every other column becomes (name, value) rows with the
    value cast to ``cast_to``. NULL values are kept. One scan, no shuffle.
    """
    lowered = {c.lower() for c in (*exclude, *remove)}
    ids = [c for c in df.columns if c.lower() in {e.lower() for e in exclude}]
    vals = [c for c in df.columns if c.lower() not in lowered]
    if not vals:
        raise ValueError("unpivot needs at least one column to unpivot")
    cast = df.select(*ids, *[F.col(c).cast(cast_to).alias(c) for c in vals])
    return cast.unpivot(ids, vals, field_name, value_name)


def select_except(
    df: DataFrame, exclude: Sequence[str] = (), *, prefix: str = "", suffix: str = ""
) -> DataFrame:
    """All columns except ``exclude`` (names compared without regard to case),
    renamed ``prefix + name + suffix``, in their order."""
    drop = {e.lower() for e in exclude}
    keep = [c for c in df.columns if c.lower() not in drop]
    return df.select(*[F.col(c).alias(f"{prefix}{c}{suffix}") for c in keep])


def blank_to_null(df: DataFrame) -> DataFrame:
    """'' becomes NULL in every string column; other columns pass through."""
    return df.select(
        *[
            _blank(f.name).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def column_values(
    df: DataFrame,
    column: str,
    *,
    order_by: str = "count(*) desc",
    max_records: int | None = None,
    where: str | Column | None = None,
) -> DataFrame:
    """Distinct values of ``column`` (NULL included) with their row count.

    ``order_by`` is an aggregate with an optional direction, such as
    'count(*) desc' (the default) or 'max(ts) asc', computed in the same
    grouping; ties go by value with NULL last. ``max_records`` keeps the top
    values, which is the point of the report rather than a cap on work. The
    grouping aggregates partially before its shuffle.
    """
    src = df.where(where) if where is not None else df
    text = order_by.strip()
    direction = "desc"
    for word in ("desc", "asc"):
        if text.lower().endswith(" " + word):
            direction, text = word, text[: -len(word) - 1].strip()
            break
    else:
        direction = "asc"
    if text.lower() in ("count(*)", "count", "count(1)"):
        key = F.count(F.lit(1))
    else:
        key = F.expr(text)
    counted = src.groupBy(F.col(column).alias("value")).agg(
        F.count(F.lit(1)).alias("row_count"), key.alias("_order")
    )
    primary = F.desc_nulls_last("_order") if direction == "desc" else F.asc_nulls_last("_order")
    out = counted.orderBy(primary, F.asc_nulls_last("value")).drop("_order")
    return out.limit(max_records) if max_records is not None else out


def column_values_of_table(
    spark: SparkSession,
    table: str,
    column: str,
    *,
    default: Sequence | None = None,
    **options,
) -> DataFrame:
    """``column_values`` of a catalog table; when the table does not exist the
    ``default`` values come back (with NULL counts), or an error without one."""
    if spark.catalog.tableExists(table):
        return column_values(spark.table(table), column, **options)
    if default is None:
        raise ValueError(f"table {table} does not exist and no default was given")
    return spark.createDataFrame([(str(v) if v is not None else None, None) for v in default], "value string, row_count bigint")


def generate_series(spark: SparkSession, upper_bound: int | None) -> DataFrame:
    """Integers 1 to ``upper_bound`` as ``generated_number``, generated in parallel."""
    if upper_bound is None or upper_bound < 1:
        raise ValueError(f"generate_series needs a positive upper bound, got {upper_bound!r}")
    return spark.range(1, int(upper_bound) + 1).select(F.col("id").alias("generated_number"))


_SPINE_UNITS = {"day": 1, "week": 7}
_SPINE_SECONDS = {"second": 1, "minute": 60, "hour": 3600}


def date_spine(spark: SparkSession, datepart: str, start: dt.date | dt.datetime, end: dt.date | dt.datetime) -> DataFrame:
    """One row per period from ``start`` up to but excluding ``end``, as ``date_<datepart>``.

    The number of rows is the number of period boundaries between the two
    ends, both cut to the period (weeks start on Monday); row k is ``start``
    plus k periods, never the previous row plus one, so month ends do not
    drift (31 January, 29 February, 31 March). Day, week, month, quarter and
    year give dates; hour, minute and second give instants (naive ends are
    UTC). The rows come from ``spark.range``, generated in parallel. Raises
    when there is no period.
    """
    if datepart in _SPINE_SECONDS:
        step = _SPINE_SECONDS[datepart]
        s_ts, e_ts = (_as_utc_datetime(x) for x in (start, end))
        s_sec, e_sec = int(s_ts.timestamp()), int(e_ts.timestamp())
        count = (e_sec // step) - (s_sec // step)
        micros = int(round(s_ts.timestamp() * 1_000_000))
        expr = F.timestamp_micros(F.lit(micros) + F.col("id") * F.lit(step * 1_000_000))
    elif datepart in _SPINE_UNITS:
        step = _SPINE_UNITS[datepart]
        s, e = _as_date(start), _as_date(end)
        if datepart == "week":
            count = ((e - dt.timedelta(days=e.weekday())) - (s - dt.timedelta(days=s.weekday()))).days // 7
        else:
            count = (e - s).days
        expr = F.date_add(F.lit(s), (F.col("id") * step).cast("int"))
    elif datepart in ("month", "quarter", "year"):
        months = {"month": 1, "quarter": 3, "year": 12}[datepart]
        s, e = _as_date(start), _as_date(end)
        count = ((e.year * 12 + e.month - 1) // months) - ((s.year * 12 + s.month - 1) // months)
        expr = F.add_months(F.lit(s), (F.col("id") * months).cast("int"))
    else:
        raise ValueError("datepart must be second, minute, hour, day, week, month, quarter or year")
    if count <= 0:
        raise ValueError(f"date_spine has no periods between {start} and {end}")
    return spark.range(count).select(expr.alias(f"date_{datepart}"))


def _as_date(x: dt.date | dt.datetime) -> dt.date:
    return x.date() if isinstance(x, dt.datetime) else x


def _as_utc_datetime(x: dt.date | dt.datetime) -> dt.datetime:
    if not isinstance(x, dt.datetime):
        x = dt.datetime(x.year, x.month, x.day)
    return x if x.tzinfo else x.replace(tzinfo=dt.timezone.utc)
