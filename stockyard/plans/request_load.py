"""How hard provider hosts are hit: requests in flight at once and within an hour.

Nearly all requests may go to one host, so both counts work on slices of an hour and
carry over between slices what the next one needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockyard.functions.columns import url_host

HOUR = 3_600_000_000  # microseconds


def _slice(at: Column) -> Column:
    return ((at - F.pmod(at, F.lit(HOUR))) / HOUR).cast("long")


def most_in_flight(requests: DataFrame) -> DataFrame:
    """``url_host`` and ``max_in_flight`` from rows of (url_host, starts, ends) in microseconds, ends excluded.

    Starts count 1 and ends -1. Within a slice their running sum gives the highest
    level relative to its beginning; the sum of the slices before gives the level there.
    """
    change = F.explode(F.array(F.struct(F.col("starts").alias("at"), F.lit(1).alias("n")), F.struct(F.col("ends").alias("at"), F.lit(-1).alias("n"))))
    steps = requests.where("starts < ends").select("url_host", change.alias("c")).groupBy("url_host", "c.at").agg(F.sum("c.n").alias("n"))
    steps = steps.withColumn("slice", _slice(F.col("at")))
    within = Window.partitionBy("url_host", "slice").orderBy("at")
    levels = steps.withColumn("level", F.sum("n").over(within))
    slices = levels.groupBy("url_host", "slice").agg(F.max("level").alias("highest"), F.sum("n").alias("n"))
    before = Window.partitionBy("url_host").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.coalesce(F.sum("n").over(before), F.lit(0)) + F.col("highest")
    return slices.withColumn("reached", reached).groupBy("url_host").agg(F.max("reached").alias("max_in_flight"))


def busiest_hours(requests: DataFrame) -> DataFrame:
    """``url_host``, ``max_per_hour`` and the earliest ``busiest_from`` (microseconds) of a span of 60 minutes that reaches it.

    Such a span can begin with a request. It ends in the slice it begins in or in the
    next one, so each request also visits the slice before its own.
    """
    counted = requests.groupBy("url_host", F.col("starts").alias("at")).agg(F.count("*").alias("n"))
    slice_ = _slice(F.col("at"))
    visits = counted.withColumn("slice", F.explode(F.array(slice_, slice_ - 1)))
    hour = Window.partitionBy("url_host", "slice").orderBy("at").rangeBetween(0, HOUR - 1)
    spans = visits.withColumn("requests", F.sum("n").over(hour)).where(_slice(F.col("at")) == F.col("slice"))
    best = F.max(F.struct("requests", (-F.col("at")).alias("at"))).alias("best")
    return spans.groupBy("url_host").agg(best).select(
        "url_host", F.col("best.requests").alias("max_per_hour"), (-F.col("best.at")).alias("busiest_from")
    )


def request_peaks(fetch_log: DataFrame) -> DataFrame:
    """Per URL host: its requests, most of them in flight at once, and most within any 60 minutes and from when.

    Rows with one ``request_id`` are copies of a request. A request is in flight for
    ``elapsed_ms`` from ``requested_at`` on, its end excluded; with 0 or less it never
    is. A NULL URL makes a host of its own.
    """
    starts = F.unix_micros("requested_at")
    ends = starts + F.coalesce("elapsed_ms", F.lit(0)) * 1000
    once = fetch_log.select("request_id", url_host("url").alias("url_host"), starts.alias("starts"), ends.alias("ends"))
    once = once.dropDuplicates(["request_id"]).drop("request_id")
    total = once.groupBy("url_host").agg(F.count("*").alias("requests"))
    for part in (most_in_flight(once), busiest_hours(once)):
        part = part.withColumnRenamed("url_host", "_host")
        total = total.join(part, total["url_host"].eqNullSafe(part["_host"]), "left").drop("_host")
    return total.select(
        "url_host",
        "requests",
        F.coalesce("max_in_flight", F.lit(0)).alias("max_in_flight"),
        "max_per_hour",
        F.timestamp_micros("busiest_from").alias("busiest_from"),
    )
