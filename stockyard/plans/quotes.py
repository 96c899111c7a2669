"""The quote feed as stored tables: cleaned quotes, and daily bars kept current by periodic loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockyard.functions.columns import order_within
from stockyard.plans.prices import usable
from stockyard.sources.catalog import Warehouse
from stockyard.streaming.sinks import BatchLog


def judged_quotes(ticks: DataFrame) -> DataFrame:
    """``ticks`` with canonical symbols and ``reason``, which is NULL for a clean quote.

    Symbols are upper-cased without surrounding spaces. Unusable quotes have the first
    reason that applies: 'symbol', 'time' (both missing) or 'price' (missing, not
    finite, or not above zero). Of usable quotes with equal symbol, time, price and
    volume the first to arrive is clean, the others are 'duplicate'.
    """
    symbol = F.nullif(F.upper(F.trim("symbol")), F.lit(""))
    unusable = (
        F.when(F.col("symbol").isNull(), "symbol")
        .when(F.col("ts").isNull(), "time")
        .when(~F.coalesce(usable(F.col("price")), F.lit(False)), "price")
    )
    judged = ticks.withColumn("symbol", symbol).withColumn("reason", unusable)
    arrivals = Window.partitionBy("reason", "symbol", "ts", "price", "volume").orderBy(F.col("received_at").asc_nulls_last(), "tick_id")
    repeated = F.col("reason").isNull() & (F.row_number().over(arrivals) > 1)
    return judged.withColumn("reason", F.when(repeated, "duplicate").otherwise(F.col("reason")))


def clean_quotes(wh: Warehouse, ticks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Store the clean quotes as ``quotes`` and the others, with their reason, as ``rejected_quotes``.

    The feed is judged and written once, in two folders that the two tables then read.
    """
    judged = judged_quotes(ticks)
    wh.ensure_namespace()
    path = wh.write_version("judged_quotes", judged.withColumn("clean", F.col("reason").isNull()), ["clean"])
    wh.point("quotes", f"{path}/clean=true", judged.drop("reason").schema)
    wh.point("rejected_quotes", f"{path}/clean=false", judged.schema)
    return wh.table("quotes"), wh.table("rejected_quotes")


BAR_PIECE = "symbol string, Date timestamp, opened decimal(38,0), Open double, closed decimal(38,0), Close double"


def bar_pieces(ticks: DataFrame) -> DataFrame:
    """What one load adds to the daily bars: Open and Close per symbol and UTC day, from its own quotes.

    ``opened`` and ``closed`` are the places of both quotes within the day, by which pieces of
    several loads merge. Ticks without symbol, time or price are ignored.
    """
    order = order_within("ts", "Date", "tick_id")
    return (
        ticks.where("symbol IS NOT NULL AND ts IS NOT NULL AND price IS NOT NULL")
        .withColumn("Date", F.date_trunc("day", "ts"))
        .groupBy("symbol", "Date")
        .agg(
            F.min(order).alias("opened"),
            F.min_by("price", order).alias("Open"),
            F.max(order).alias("closed"),
            F.max_by("price", order).alias("Close"),
        )
    )


def merged_bars(log: BatchLog, spark: SparkSession) -> DataFrame:
    """The daily bars after all loads: symbol, Date, Open, Close, first_close (after the first load) and loads."""
    return log.read(spark).groupBy("symbol", "Date").agg(
        F.min_by("Open", "opened").alias("Open"),
        F.max_by("Close", "closed").alias("Close"),
        F.min_by("Close", "batch_id").alias("first_close"),
        F.count("*").alias("loads"),
    )


def load_months(log: BatchLog, ticks: DataFrame) -> None:
    """One load per UTC month of ``received_at``, in order, numbered like 202401.

    Each load reads its own month of the feed and adds its pieces to ``log``; bars without
    new quotes are not touched. Repeating a load changes nothing.
    """
    month = F.to_date(F.date_trunc("month", "received_at")).alias("month")
    months = [r.month for r in ticks.where("received_at IS NOT NULL").select(month).distinct().orderBy("month").collect()]
    for first in months:
        start = dt.datetime(first.year, first.month, 1, tzinfo=dt.timezone.utc)
        end = start.replace(year=first.year + first.month // 12, month=first.month % 12 + 1)
        arrived = ticks.where((F.col("received_at") >= F.lit(start)) & (F.col("received_at") < F.lit(end)))
        log.writer(bar_pieces)(arrived, first.year * 100 + first.month)
