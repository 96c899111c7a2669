"""Alerts for tracked symbols that fall silent during trading hours.

A watch runs from 15:00 to 21:00 UTC on each Monday to Friday. A symbol is silent
in a stretch of more than an hour of a watch without any tick of it. Only arrival
times count.

Each batch writes the first and last arrival per tracked symbol and hour. No
silence fits between two ticks of one hour, so these pieces hold every silence
exactly, however the feed is cut into batches, and they merge.

After each batch the job looks at the watches since the batch before and raises an
alert for every silence that has lasted over an hour by the feed's own clock, the
newest arrival of any symbol. It does not wait for the symbol's next tick. An alert
is raised once; a batch repeated after a failure replaces its first attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockyard.streaming.sinks import BatchLog
from stockyard.streaming.ticks import triggered

OPENS_AT, CLOSES_AT = 15, 21
LONGEST_PAUSE = "INTERVAL 1 HOUR"

# Rows of one batch in each log. Arrivals of all symbols that are not tracked have a NULL symbol.
ARRIVALS_ROW = "symbol string, hour timestamp, first timestamp, last timestamp"
ALERT_ROW = "symbol string, silent_from timestamp, raised_at timestamp"


def merge_arrivals(pieces: DataFrame) -> DataFrame:
    """First and last arrival per symbol and hour, from any number of pieces."""
    return pieces.groupBy("symbol", "hour").agg(F.min("first").alias("first"), F.max("last").alias("last"))


def arrivals(ticks: DataFrame, tracked: DataFrame) -> DataFrame:
    """First and last arrival per hour of each ``tracked`` symbol, and of all others together."""
    at = F.col("received_at")
    timed = ticks.where(at.isNotNull()).select("symbol", F.date_trunc("hour", at).alias("hour"), at.alias("first"), at.alias("last"))
    known = tracked.select("symbol", F.col("symbol").alias("known")).distinct()
    return merge_arrivals(merge_arrivals(timed).join(known, "symbol", "left").drop("symbol").withColumnRenamed("known", "symbol"))


def silences(pieces: DataFrame, tracked: DataFrame, *, after_batch: int | None = None) -> DataFrame:
    """``symbol``, ``silent_from`` and ``silent_until`` of every silence in the logged ``pieces``.

    Watches are cut to the span from the first to the last arrival of any symbol.
    A silence starts at the symbol's last tick or with the watch, and ends at its next
    tick or with the watch. ``tracked`` symbols without a tick are silent in every
    watch; NULL symbols are ignored. With ``after_batch``, watches of days that were
    over when that batch ended are left out.
    """
    before = F.max(F.when(F.col("batch_id") <= F.lit(after_batch), F.col("last")))
    bounds = [F.min("first"), F.max("last"), F.coalesce(before, F.min("first"))]
    start, end, since = [F.timestamp_micros(F.lit(t).cast("long")) for t in pieces.agg(*map(F.unix_micros, bounds)).first()]
    first_day = F.date_trunc("day", since)
    days = F.sequence(first_day, F.date_trunc("day", end), F.expr("INTERVAL 1 DAY"))
    watches = (
        tracked.where("symbol IS NOT NULL")
        .select("symbol")
        .distinct()
        .withColumn("day", F.explode(days))
        .where(F.weekday("day") < 5)
        .withColumn("opens", F.greatest(F.timestamp_add("HOUR", F.lit(OPENS_AT), F.col("day")), start))
        .withColumn("closes", F.least(F.timestamp_add("HOUR", F.lit(CLOSES_AT), F.col("day")), end))
        .where("opens < closes")
    )
    heard = (
        merge_arrivals(pieces.where((F.col("hour") >= first_day) & F.hour("hour").between(OPENS_AT, CLOSES_AT - 1)))
        .withColumn("day", F.date_trunc("day", "hour"))
        .join(watches, ["symbol", "day"], "left_semi")
        .select("symbol", "day", F.lit(1).alias("place"), "first", "last")
    )
    edges = [
        watches.select("symbol", "day", F.lit(place).alias("place"), F.col(at).alias("first"), F.col(at).alias("last"))
        for place, at in ((0, "opens"), (2, "closes"))
    ]
    in_order = Window.partitionBy("symbol", "day").orderBy("place", "first")
    return (
        heard.unionByName(edges[0])
        .unionByName(edges[1])
        .select("symbol", F.col("last").alias("silent_from"), F.lead("first").over(in_order).alias("silent_until"))
        .where(F.col("silent_until") - F.col("silent_from") > F.expr(LONGEST_PAUSE))
    )


def _logs(sink: str) -> tuple[BatchLog, BatchLog]:
    return BatchLog(f"{sink}/arrivals", ARRIVALS_ROW), BatchLog(f"{sink}/alerts", ALERT_ROW)


def start_silence_alerts(
    ticks_stream: DataFrame, tracked: DataFrame, sink: str, checkpoint: str, *, available_now: bool = True
) -> StreamingQuery:
    """Watch the feed for silences of the ``tracked`` symbols (column ``symbol``)."""
    heard, raised = _logs(sink)

    def watch(batch: DataFrame, batch_id: int) -> None:
        heard.writer(lambda ticks: arrivals(ticks, tracked))(batch, batch_id)
        pieces = heard.read(batch.sparkSession).where(F.col("batch_id") <= batch_id)
        before = raised.read(batch.sparkSession).where(F.col("batch_id") < batch_id)
        now = silences(pieces, tracked, after_batch=batch_id - 1).join(before, ["symbol", "silent_from"], "left_anti")
        clock = F.timestamp_micros(F.lit(pieces.agg(F.unix_micros(F.max("last"))).first()[0]).cast("long"))
        raised.writer()(now.select("symbol", "silent_from", clock.alias("raised_at")), batch_id)

    writer = ticks_stream.writeStream.foreachBatch(watch).option("checkpointLocation", checkpoint)
    return triggered(writer, available_now).start()


def read_silences(spark: SparkSession, sink: str, tracked: DataFrame) -> DataFrame:
    """Every silence so far; one that still lasts ends at the feed's newest arrival."""
    return silences(_logs(sink)[0].read(spark), tracked)


def read_alerts(spark: SparkSession, sink: str) -> DataFrame:
    """The alerts as they were raised: ``symbol``, ``silent_from`` and the feed's time ``raised_at``."""
    return _logs(sink)[1].read(spark).select("symbol", "silent_from", "raised_at")


def compact_silences(spark: SparkSession, sink: str) -> int | None:
    """Merge each log into one snapshot; returns the last batch the arrivals cover."""
    heard, raised = _logs(sink)
    raised.compact(spark, lambda rows: rows.drop("batch_id"))
    return heard.compact(spark, merge_arrivals)
