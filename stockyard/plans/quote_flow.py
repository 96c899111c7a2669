"""How quotes follow one another: sessions, prices at other venues, distinct symbols over periods.

A busy symbol can hold a large part of all quotes, so no step sorts all quotes of a
symbol in one task. Quotes are first reduced to pieces of time, and only the pieces of
a symbol are put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockyard.plans.prices import usable
from stockyard.sources.catalog import Warehouse

SESSION_GAP_MINUTES = 30
SKETCH_SIZE = 14  # log2 of the sketch's registers: about 1 % error


def piece_of(ts: Column, minutes: int) -> Column:
    """The number of the piece of ``minutes`` that holds ``ts``, counted from 1970."""
    length = minutes * 60_000_000
    micros = F.unix_micros(ts)
    return ((micros - F.pmod(micros, F.lit(length))) / length).cast("long")


def quote_sessions(ticks: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Stretches of quoting per symbol without a gap of ``gap_minutes`` or more.

    Returns symbol, started_at, ended_at, ticks and volume (NULL if no quote has one).
    Quotes without a symbol or time are ignored. No gap fits into a piece of time as
    long as itself, so quotes are first added up by symbol and piece; what is put in
    order are the pieces.
    """
    pieces = (
        ticks.where(F.col("symbol").isNotNull() & F.col("ts").isNotNull())
        .groupBy("symbol", piece_of(F.col("ts"), gap_minutes).alias("piece"))
        .agg(F.min("ts").alias("first"), F.max("ts").alias("last"), F.count("*").alias("ticks"), F.sum("volume").alias("volume"))
    )
    in_order = Window.partitionBy("symbol").orderBy("piece")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    opens = F.coalesce(pause >= gap_minutes * 60_000_000, F.lit(True)).cast("int")
    numbered = pieces.withColumn("opens", opens).withColumn("session", F.sum("opens").over(in_order))
    return (
        numbered.groupBy("symbol", "session")
        .agg(
            F.min("first").alias("started_at"),
            F.max("last").alias("ended_at"),
            F.sum("ticks").alias("ticks"),
            F.sum("volume").alias("volume"),
        )
        .drop("session")
    )


def cross_venue_quotes(ticks: DataFrame, piece_minutes: int = 24 * 60) -> DataFrame:
    """Each usable quote next to the last one before it of the same symbol at another venue.

    Quotes of a symbol are ordered by ts, then tick_id. ``premium`` is price over
    other_price less 1. Quotes without symbol, time, venue or a finite price above
    zero are ignored; the first quotes of a symbol have no other venue yet.

    The search runs within pieces of time. For quotes whose piece holds no other venue
    before them, each piece hands on its last quote and that quote's own other venue,
    which is all that the next piece can need.
    """
    used = ticks.where(
        F.col("symbol").isNotNull() & F.col("ts").isNotNull() & F.col("venue").isNotNull() & usable(F.col("price"))
    ).select("tick_id", "symbol", "ts", "venue", "price", piece_of(F.col("ts"), piece_minutes).alias("piece"))
    quote = F.struct("venue", "price")

    def before(latest: Column, venue: Column) -> Column:
        return F.when(latest["venue"] != venue, latest)

    within = Window.partitionBy("symbol", "piece").orderBy("ts", "tick_id")
    changed = used.withColumn("changed", before(F.lag(quote).over(within), F.col("venue")))
    local = changed.withColumn("other", F.last("changed", ignorenulls=True).over(within))

    across = Window.partitionBy("symbol").orderBy("piece")
    last = F.max_by(F.struct(quote.alias("quote"), "other"), F.struct("ts", "tick_id")).alias("last")
    edges = local.groupBy("symbol", "piece").agg(last).select("symbol", "piece", "last.*")
    found = F.coalesce("other", before(F.lag("quote").over(across), F.col("quote.venue")))
    edges = edges.withColumn("other", found).withColumn("other", F.last("other", ignorenulls=True).over(across))
    carried = edges.select(
        "symbol", "piece", F.lag("quote").over(across).alias("carried"), F.lag("other").over(across).alias("carried_other")
    )
    earlier = F.coalesce(before(F.col("carried"), F.col("venue")), F.col("carried_other"))
    return (
        local.join(carried, ["symbol", "piece"])
        .withColumn("other", F.coalesce("other", earlier))
        .select(
            "tick_id",
            "symbol",
            "ts",
            "venue",
            "price",
            F.col("other.venue").alias("other_venue"),
            F.col("other.price").alias("other_price"),
            (F.col("price") / F.col("other.price") - 1).alias("premium"),
        )
    )


def store_daily_symbols(wh: Warehouse, ticks: DataFrame, table: str = "daily_symbols") -> DataFrame:
    """Store one sketch per UTC day of the distinct symbols quoted on it: ``day`` and ``symbols``."""
    quoted = ticks.where(F.col("symbol").isNotNull() & F.col("ts").isNotNull())
    sketch = F.hll_sketch_agg("symbol", F.lit(SKETCH_SIZE)).alias("symbols")
    return wh.replace(table, quoted.groupBy(F.to_date("ts").alias("day")).agg(sketch))


def active_symbols(daily_symbols: DataFrame, periods: tuple[int, ...]) -> DataFrame:
    """Estimated distinct symbols quoted in the ``periods`` (calendar days) that end with each stored day.

    Only the daily sketches are read, one row per day, which is why one task can merge them.
    """
    at = F.unix_date("day")
    merged = [
        F.hll_sketch_estimate(F.hll_union_agg("symbols").over(Window.orderBy(at).rangeBetween(1 - days, 0)))
        .cast("double")
        .alias(f"last_{days}")
        for days in periods
    ]
    return daily_symbols.select("day", *merged)
