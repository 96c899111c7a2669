"""Streaming jobs over the quote feed.

The feed is read with Structured Streaming; each job writes to a
``BatchLog`` through ``foreachBatch`` and keeps its progress in a checkpoint,
so a stopped job restarts where it left off without losing or double-counting
rows. The final result is read from the log as a batch DataFrame.

* Minute bars keep no streaming state: ticks may be days late, so every batch
  writes partial bars and the reader merges them. Memory stays bounded however
  late a tick arrives.
* The last price per symbol is a stateful aggregation whose state is one row
  per symbol.
* Late-tick counts group by arrival hour and keep no streaming state either: every
  batch writes its own counts, and the reader adds them up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockyard.functions.columns import order_within
from stockyard.schemas import TICKS
from stockyard.streaming.sinks import BatchLog

LATE_AFTER_SECONDS = 60
FILES_PER_TRIGGER = 1000

# Rows of one batch in each log, so an empty log reads as an empty table.
MINUTE_BAR_PIECE = (
    "symbol string, minute timestamp, open_key decimal(38,0), open double, close_key decimal(38,0), "
    "close double, high double, low double, volume bigint, ticks bigint"
)
LAST_PRICE_ROW = "symbol string, ts timestamp, price double, tick_id bigint"
LATE_TICKS_ROW = "symbol string, hour timestamp, ticks bigint, late_ticks bigint"


def read_tick_stream(spark: SparkSession, folder: str, *, max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """The quote feed: Parquet files arriving in ``folder`` (a glob is allowed).

    The jobs below accept ticks in any order, so a backlog is taken in batches of
    ``max_files_per_trigger`` files rather than at once.
    """
    return spark.readStream.schema(TICKS).option("maxFilesPerTrigger", max_files_per_trigger).parquet(folder)


def _priced(ticks: DataFrame) -> DataFrame:
    return ticks.where(F.col("symbol").isNotNull() & F.col("ts").isNotNull() & F.col("price").isNotNull())


# --- minute bars -------------------------------------------------------------


def minute_bar_partials(ticks: DataFrame) -> DataFrame:
    """Per (symbol, minute of ts) bar pieces of one batch, mergeable with other pieces.

    The open and close keys order ticks by (ts, tick_id) within the minute as
    one decimal, so pieces of the same minute from any batch compare.
    """
    key = order_within("ts", "minute", "tick_id")
    return (
        _priced(ticks)
        .withColumn("minute", F.date_trunc("minute", "ts"))
        .groupBy("symbol", "minute")
        .agg(
            F.min(key).alias("open_key"),
            F.min_by("price", key).alias("open"),
            F.max(key).alias("close_key"),
            F.max_by("price", key).alias("close"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.sum("volume").alias("volume"),
            F.count(F.lit(1)).alias("ticks"),
        )
    )


def merge_minute_bar_partials(partials: DataFrame) -> DataFrame:
    """Pieces merged into one piece per (symbol, minute), still mergeable."""
    return partials.groupBy("symbol", "minute").agg(
        F.min("open_key").alias("open_key"),
        F.min_by("open", "open_key").alias("open"),
        F.max("close_key").alias("close_key"),
        F.max_by("close", "close_key").alias("close"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.sum("volume").alias("volume"),
        F.sum("ticks").alias("ticks"),
    )


def merge_minute_bars(partials: DataFrame) -> DataFrame:
    """Final minute bars from any number of pieces per (symbol, minute)."""
    return partials.groupBy("symbol", "minute").agg(
        F.min_by("open", "open_key").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "close_key").alias("close"),
        F.sum("volume").cast("bigint").alias("volume"),
        F.sum("ticks").cast("bigint").alias("ticks"),
    )


def start_minute_bars(ticks_stream: DataFrame, sink: str, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    writer = ticks_stream.writeStream.foreachBatch(BatchLog(sink).writer(minute_bar_partials)).option(
        "checkpointLocation", checkpoint
    )
    return triggered(writer, available_now).start()


def read_minute_bars(spark: SparkSession, sink: str) -> DataFrame:
    return merge_minute_bars(BatchLog(sink, MINUTE_BAR_PIECE).read(spark))


def compact_minute_bars(spark: SparkSession, sink: str) -> int | None:
    """Merge the minute-bar log into one snapshot; returns the last batch it covers."""
    return BatchLog(sink).compact(spark, merge_minute_bar_partials)


# --- last price ----------------------------------------------------------------


def last_price_updates(ticks_stream: DataFrame) -> DataFrame:
    """Running latest (ts, tick_id) row per symbol; state is one row per symbol."""
    key = F.struct("ts", "tick_id")
    return (
        _priced(ticks_stream)
        .groupBy("symbol")
        .agg(F.max_by(F.struct("ts", "price", "tick_id"), key).alias("last"))
        .select("symbol", "last.ts", "last.price", "last.tick_id")
    )


def start_last_price(ticks_stream: DataFrame, sink: str, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    writer = (
        last_price_updates(ticks_stream)
        .writeStream.outputMode("update")
        .foreachBatch(BatchLog(sink).writer())
        .option("checkpointLocation", checkpoint)
    )
    return triggered(writer, available_now).start()


def read_last_price(spark: SparkSession, sink: str) -> DataFrame:
    return BatchLog(sink, LAST_PRICE_ROW).latest(spark, ["symbol"]).select("symbol", "ts", "price", "tick_id")


def compact_last_price(spark: SparkSession, sink: str) -> int | None:
    return BatchLog(sink).compact(spark, lambda rows: BatchLog.latest_of(rows, ["symbol"]))


# --- late ticks ------------------------------------------------------------------


def late_tick_partials(ticks: DataFrame) -> DataFrame:
    """Ticks and late ticks per symbol and arrival hour within one batch.

    A tick is late when it reached us more than a minute after it was observed;
    a NULL ``ts`` is not late.
    """
    delay = F.unix_micros("received_at") - F.unix_micros("ts")
    return (
        ticks.where(F.col("symbol").isNotNull())
        .groupBy("symbol", F.date_trunc("hour", "received_at").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("ticks"),
            F.count_if(delay > F.lit(LATE_AFTER_SECONDS * 1_000_000)).alias("late_ticks"),
        )
    )


def merge_late_ticks(partials: DataFrame) -> DataFrame:
    """Totals from any number of batches; a tick delivered days late adds to its own hour."""
    return partials.groupBy("symbol", "hour").agg(
        F.sum("ticks").cast("bigint").alias("ticks"), F.sum("late_ticks").cast("bigint").alias("late_ticks")
    )


def start_late_ticks(ticks_stream: DataFrame, sink: str, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    writer = ticks_stream.writeStream.foreachBatch(BatchLog(sink).writer(late_tick_partials)).option(
        "checkpointLocation", checkpoint
    )
    return triggered(writer, available_now).start()


def read_late_ticks(spark: SparkSession, sink: str) -> DataFrame:
    return merge_late_ticks(BatchLog(sink, LATE_TICKS_ROW).read(spark))


def compact_late_ticks(spark: SparkSession, sink: str) -> int | None:
    return BatchLog(sink).compact(spark, merge_late_ticks)


def triggered(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, raising its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
