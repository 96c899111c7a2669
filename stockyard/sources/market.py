"""Market-data extraction expressed as table jobs.

Daily bars are computed from the quote table rather than requested one symbol
at a time, and provider profile responses are flattened from stored JSON. The
tracked instruments arrive as a table; a list of bounded length becomes an IN
filter that reaches the Parquet scan, a longer one a semi-join.
"""

from __future__ import annotations

import calendar
import datetime as dt
import re
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockyard.functions.columns import (
    is_json_object,
    json_integer_field,
    json_object,
    json_string_field,
    order_within,
)
from stockyard.schemas import PROFILE_FIELDS

_PERIOD = re.compile(r"^(\d+)(d|wk|mo|y)$")


def period_start(as_of: dt.datetime, period: str) -> dt.datetime:
    """Start of a trailing period such as '5d', '2wk', '3mo' or '1y' ending at ``as_of``."""
    m = _PERIOD.match(period)
    if not m:
        raise ValueError(f"unsupported period {period!r}; use <n>d, <n>wk, <n>mo or <n>y")
    n, unit = int(m.group(1)), m.group(2)
    if unit == "d":
        return as_of - dt.timedelta(days=n)
    if unit == "wk":
        return as_of - dt.timedelta(weeks=n)
    months = n if unit == "mo" else 12 * n
    y, mth = divmod(as_of.month - 1 - months, 12)
    year, month = as_of.year + y, mth + 1
    day = min(as_of.day, calendar.monthrange(year, month)[1])
    return as_of.replace(year=year, month=month, day=day)


def as_utc(moment: dt.datetime) -> dt.datetime:
    """An aware datetime; a naive one is taken to be UTC."""
    return moment if moment.tzinfo else moment.replace(tzinfo=dt.timezone.utc)


_INTERVAL_UNIT = {"1d": "day", "1h": "hour", "1wk": "week", "1mo": "month", "1m": "minute"}


def restrict_to_symbols(df: DataFrame, symbols: DataFrame, column: str = "symbol") -> DataFrame:
    """Rows of ``df`` whose ``column`` equals one of ``symbols`` exactly; Spark picks the join from the sizes."""
    return df.join(symbols.select(F.col("symbol").alias("_sym")), F.col(column) == F.col("_sym"), "left_semi")


def tracked_symbols(watchlist: DataFrame, list_name: str) -> DataFrame:
    """Symbols of one watchlist list (exact match on the list name)."""
    return watchlist.where(F.col("list_name") == F.lit(list_name)).select("symbol")


def price_bars(
    ticks: DataFrame,
    symbols: DataFrame,
    *,
    as_of: dt.datetime,
    period: str = "3mo",
    interval: str = "1d",
) -> DataFrame:
    """Open and close per symbol and interval over a trailing period.

    Quotes of the listed symbols (exact match) with ``ts`` in
    ``[as_of - period, as_of)`` and non-NULL ``ts`` and ``price`` are grouped by
    symbol and interval start. Open is the price of the earliest quote (ties to
    the smaller ``tick_id``), Close of the latest (ties to the larger). Output:
    Date, Open, Close, symbol.

    The time and symbol filters reach the Parquet scan; the grouping
    aggregates partially before its shuffle on (symbol, interval), so a busy
    symbol costs one row per interval and task on the wire, and its intervals
    spread over all reducers. The (ts, tick_id) order is one decimal
    (``order_within``), so the aggregation hashes instead of sorting.
    """
    unit = _INTERVAL_UNIT.get(interval)
    if unit is None:
        raise ValueError(f"unsupported interval {interval!r}")
    as_of = as_utc(as_of)
    start = period_start(as_of, period)
    window = ticks.where((F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(as_of)) & F.col("price").isNotNull())
    q = restrict_to_symbols(window, symbols).select(
        "symbol", "ts", "price", "tick_id", F.date_trunc(unit, "ts").alias("Date")
    )
    order = order_within("ts", "Date", "tick_id")
    return q.groupBy("symbol", "Date").agg(
        F.min_by("price", order).alias("Open"),
        F.max_by("price", order).alias("Close"),
    ).select("Date", "Open", "Close", "symbol")


def close_series(
    ticks: DataFrame,
    symbols: DataFrame,
    *,
    as_of: dt.datetime,
    period: str = "5d",
    interval: str = "1d",
) -> DataFrame:
    """Close-only series: Date, Close and the symbol under the name ``simbolo``."""
    bars = price_bars(ticks, symbols, as_of=as_of, period=period, interval=interval)
    return bars.select("Date", "Close", F.col("symbol").alias("simbolo"))


def concat_series(*frames: DataFrame) -> DataFrame:
    """Stack series by column name, keeping every row, duplicates included."""
    if not frames:
        raise ValueError("concat_series needs at least one input")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def series_of_symbols(prices: DataFrame, symbols: DataFrame) -> DataFrame:
    """The rows of ``prices`` whose symbol is one of ``symbols`` (exact match).

    Equivalent to stacking one filtered input per symbol, in a single scan.
    """
    return restrict_to_symbols(prices, symbols)


def company_profiles(payloads: DataFrame, payload_col: str = "payload", symbol_col: str = "symbol") -> DataFrame:
    """Flatten provider profile responses into the seven profile fields.

    Text fields come through when the JSON field holds a string (escapes
    decoded); ``enterpriseValue`` when it holds a JSON integer. A missing
    field, JSON null or a value of another type gives NULL; a NULL, empty or
    invalid payload gives NULL in all seven fields and the row stays. The
    symbol is the requested one, not the payload's.
    """
    v = json_object(payload_col)
    cols = [
        json_integer_field(v, f).alias(f) if f == "enterpriseValue" else json_string_field(v, f).alias(f)
        for f in PROFILE_FIELDS
    ]
    return payloads.select(*cols, F.col(symbol_col).alias("symbol"))


def parsed_payloads(payloads: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Payload rows with the seven fields read out and ``is_object`` telling
    whether the payload is a valid JSON object."""
    v = json_object(payload_col)
    cols = [
        json_integer_field(v, f).alias(f) if f == "enterpriseValue" else json_string_field(v, f).alias(f)
        for f in PROFILE_FIELDS
    ]
    rest = [c for c in payloads.columns if c != payload_col]
    return payloads.select(*rest, is_json_object(v).alias("is_object"), *cols)


def fetch_per_symbol(
    symbols: DataFrame,
    fetch: Callable[[str], pa.Table | pd.DataFrame | Iterable[pa.RecordBatch] | None],
    schema: StructType | str,
    *,
    partitions: int | None = None,
) -> DataFrame:
    """Run ``fetch(symbol)`` once per distinct symbol on the executors and stack the results.

    Symbols are spread over ``partitions`` tasks (default: one per symbol, up
    to the session's shuffle partitions); each task calls ``fetch`` for its symbols in turn and
    streams the results back as Arrow batches. ``fetch`` returns Arrow record
    batches, one at a time, or an Arrow table (values kept exactly, NaN
    included) or a pandas frame (where pandas cannot tell NaN from missing, so
    NaN arrives as NULL), with the columns of ``schema``; their types are cast to
    those of ``schema``, instants without a zone being UTC. A failed task is retried by Spark, so ``fetch`` must be safe to
    repeat.
    """
    spark = symbols.sparkSession
    distinct = symbols.select("symbol").where(F.col("symbol").isNotNull()).distinct()
    if partitions is None:
        cap = int(spark.conf.get("spark.sql.shuffle.partitions"))
        n = max(1, min(cap, distinct.limit(cap).count()))
    else:
        n = partitions
    out_schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    names, kinds = out_schema.fieldNames(), spark.createDataFrame([], out_schema).toArrow().schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sym in batch.column("symbol").to_pylist():
                got = fetch(sym)
                if got is None:
                    continue
                if isinstance(got, pd.DataFrame):
                    got = pa.Table.from_pandas(got, preserve_index=False)
                for part in got.to_batches() if isinstance(got, pa.Table) else got:
                    if part.num_rows:
                        yield from pa.Table.from_batches([part]).select(names).cast(kinds).to_batches()

    return distinct.repartition(n, "symbol").mapInArrow(run, out_schema)


def _symbol_folder(symbol: str) -> str:
    return f"symbol_bytes=x{symbol.encode().hex().upper()}"


def write_archive(df: DataFrame, path: str, symbol_col: str = "symbol") -> None:
    """Store ``df`` as Parquet with one folder per symbol, for ``archive_fetcher``.

    Folders are named by the symbol's bytes, so symbols that differ in case, padding or
    signs never share one. Rows are spread over tasks by size: a busy symbol gets several files,
    and quiet ones are written together.
    """
    keyed = df.withColumn("symbol_bytes", F.concat(F.lit("x"), F.hex(F.encode(symbol_col, "UTF-8"))))
    keyed.hint("rebalance", "symbol_bytes").write.mode("errorifexists").partitionBy("symbol_bytes").parquet(path)


def archive_fetcher(path: str, columns: list[str]) -> Callable[[str], Iterator[pa.RecordBatch] | None]:
    """A fetch function that serves one symbol's rows from an archive made by ``write_archive``.

    Each call lists and reads the files of its own symbol only, one batch at a time, and
    of them only ``columns``. A symbol without a folder has no rows.
    """

    def fetch(symbol: str) -> Iterator[pa.RecordBatch] | None:
        import pyarrow.dataset as ds
        from pyarrow import fs

        files, root = fs.FileSystem.from_uri(path)
        folder = f"{root}/{_symbol_folder(symbol)}"
        if files.get_file_info(folder).type == fs.FileType.NotFound:
            return None
        return ds.dataset(folder, filesystem=files, format="parquet").to_batches(columns=columns)

    return fetch
