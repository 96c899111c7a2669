"""The market over time: falls from a high and their recovery, and an index of all companies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockyard.plans.archive_care import trading_calendar
from stockyard.plans.prices import complete_price_history, in_order, usable_closes
from stockyard.plans.profiles import usable_profiles

MONTH_MICROS = 30 * 24 * 3_600_000_000
FIRST_LEVEL = 100.0


def price_falls(bars: DataFrame, depth: float = 0.1) -> DataFrame:
    """Falls of at least ``depth`` from a symbol's highest close so far, with their low and recovery.

    A peak is a close at least as high as all before it, and its fall lasts until the
    next peak. ``recovered_date`` is that next peak, NULL if there is none yet;
    ``within_month`` tells whether it came at most 30 times 24 hours after the low.
    """
    highest_before = F.max("close").over(in_order().rowsBetween(Window.unboundedPreceding, -1))
    closes = usable_closes(bars).withColumn("peak", F.col("close") >= F.coalesce(highest_before, F.lit(0.0)))
    so_far = in_order().rowsBetween(Window.unboundedPreceding, 0)
    falls = (
        closes.withColumn("number", F.count_if("peak").over(so_far))
        .groupBy("symbol", "number")
        .agg(
            F.max(F.when(F.col("peak"), F.struct("Date", "close"))).alias("top"),
            F.min(F.when(~F.col("peak"), F.struct("close", "Date"))).alias("low"),
        )
        .withColumn("recovered_date", F.lead("top.Date").over(Window.partitionBy("symbol").orderBy("number")))
        .where(F.col("low.close") <= (1 - depth) * F.col("top.close"))
    )
    waited = F.unix_micros("recovered_date") - F.unix_micros("low.Date")
    return falls.select(
        "symbol",
        F.col("top.Date").alias("peak_date"),
        F.col("top.close").alias("peak_close"),
        F.col("low.Date").alias("low_date"),
        F.col("low.close").alias("low_close"),
        "recovered_date",
        F.coalesce(waited <= MONTH_MICROS, F.lit(False)).alias("within_month"),
    )


def known_valuations(payloads: DataFrame) -> DataFrame:
    """``symbol`` and ``weight``, its latest valuation above zero, for the days ``known_from`` until before ``known_until``.

    A profile counts from the day after it was fetched, so later ones never change
    earlier days.
    """
    valued = usable_profiles(payloads).where("enterpriseValue > 0 AND fetched_at IS NOT NULL")
    latest = F.max_by("enterpriseValue", F.struct("fetched_at", "fetch_id")).alias("weight")
    daily = valued.groupBy("symbol", F.date_add(F.to_date("fetched_at"), 1).alias("known_from")).agg(latest)
    return daily.withColumn("known_until", F.lead("known_from").over(Window.partitionBy("symbol").orderBy("known_from")))


def market_index(bars: DataFrame, ticks: DataFrame, payloads: DataFrame) -> DataFrame:
    """One row per trading day: day, companies, ret and level of an index weighted by valuation.

    Members of a day have a repaired close on it and on the trading day before, and a
    valuation known before it began. ``ret`` is the weighted mean of their returns, NULL without
    members. The level starts at 100 and is chained; a day without members leaves it.
    """
    calendar = trading_calendar(bars)
    closes = complete_price_history(bars, ticks).where("close IS NOT NULL").join(calendar, "day")
    by_day = Window.partitionBy("symbol").orderBy("number")
    before = F.when(F.lag("number").over(by_day) == F.col("number") - 1, F.lag("close").over(by_day))
    returns = closes.withColumn("ret", F.col("close") / before - 1).where("ret IS NOT NULL").select("symbol", "day", "ret")
    valued = known_valuations(payloads).withColumnRenamed("symbol", "_symbol")
    known = (F.col("day") >= F.col("known_from")) & (F.col("known_until").isNull() | (F.col("day") < F.col("known_until")))
    members = returns.join(valued, (F.col("symbol") == F.col("_symbol")) & known)
    weight = F.col("weight").cast("double")
    daily = members.groupBy("day").agg(F.count("*").alias("companies"), (F.sum(weight * F.col("ret")) / F.sum(weight)).alias("ret"))
    growth = F.product(1 + F.coalesce("ret", F.lit(0.0))).over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    return calendar.join(daily, "day", "left").select(
        "day", F.coalesce("companies", F.lit(0)).alias("companies"), "ret", (FIRST_LEVEL * growth).alias("level")
    )
