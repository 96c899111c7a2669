"""Market analytics over bars, ticks and the company tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockyard.functions.columns import haversine_distance, order_within, width_bucket
from stockyard.operators.dedup import deduplicate

TICK_KEY = ("symbol", "ts", "price", "volume")


def drop_redelivered_ticks(ticks: DataFrame) -> DataFrame:
    """Keep the earliest arrival of each observation.

    A re-delivered tick repeats symbol, ts, price and volume under a new
    ``tick_id``; the first by ``received_at``, then ``tick_id``, is kept with
    all its columns.
    """
    return deduplicate(ticks, list(TICK_KEY), ["received_at", "tick_id"])


def daily_closes(bars: DataFrame) -> DataFrame:
    """Close per (symbol, Date): the largest non-NULL Close of its rows (NaN above all)."""
    return (
        bars.where(F.col("symbol").isNotNull() & F.col("Date").isNotNull())
        .groupBy("symbol", "Date")
        .agg(F.max("Close").alias("close"))
    )


def daily_returns(bars: DataFrame) -> DataFrame:
    """Close-to-close return per symbol and bar instant.

    ``prev_close`` is the close at the symbol's latest earlier Date; ``ret`` is
    close / prev_close - 1, NULL when either is NULL or prev_close is 0. The
    window runs per symbol over one row per bar instant, which the calendar
    bounds (a few hundred per year), whatever the number of raw rows.
    """
    closes = daily_closes(bars)
    w = Window.partitionBy("symbol").orderBy("Date")
    prev = F.lag("close").over(w)
    return closes.select(
        "symbol",
        "Date",
        "close",
        prev.alias("prev_close"),
    ).withColumn("ret", F.try_divide(F.col("close"), F.col("prev_close")) - F.lit(1.0))


def missing_trading_days(bars: DataFrame) -> DataFrame:
    """Trading days inside each symbol's own first-to-last range with no bar.

    Trading days are the UTC days on which any symbol has a bar. Instead of
    pairing every symbol with every day, each symbol's present days are put
    in order and only the gaps between consecutive present days are expanded
    into calendar days, which are then kept when they are trading days. Work
    and output grow with the missing days, not with symbols times days.
    """
    present = (
        bars.where(F.col("symbol").isNotNull() & F.col("Date").isNotNull())
        .select("symbol", F.to_date("Date").alias("day"))
        .distinct()
    )
    w = Window.partitionBy("symbol").orderBy("day")
    gaps = (
        present.withColumn("prev_day", F.lag("day").over(w))
        .where(F.datediff("day", "prev_day") > 1)
        .select(
            "symbol",
            F.explode(F.sequence(F.date_add("prev_day", 1), F.date_sub("day", 1))).alias("day"),
        )
    )
    trading_days = present.select("day").distinct()
    return gaps.join(trading_days, "day", "left_semi").select("symbol", "day")


def daily_volume_vwap(ticks: DataFrame) -> DataFrame:
    """Trades, volume and volume-weighted average price per symbol and UTC day.

    Re-delivered ticks are dropped first. Only the key columns (symbol, ts,
    price, volume) are used afterwards, so the kept copy of each key does not
    matter and the deduplication is a distinct on those columns. The distinct
    collapses copies inside each task before its shuffle, which spreads even a
    single busy symbol-day over all reducers by its full key; the daily
    grouping then moves one partial row per (symbol, day) and task. Rows need
    non-NULL symbol, ts and volume and a price above 0 (NaN excluded).
    """
    p = F.col("price")
    valid = ticks.where(
        F.col("symbol").isNotNull()
        & F.col("ts").isNotNull()
        & F.col("volume").isNotNull()
        & (p > 0)
        & ~F.isnan(p)
    )
    distinct = valid.select("symbol", "ts", "price", "volume").distinct()
    vol = F.sum("volume")
    return distinct.groupBy("symbol", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("trades"),
        vol.alias("volume"),
        F.try_divide(F.sum(p * F.col("volume")), vol).alias("vwap"),
    )


def bar_vs_tick_close(bars: DataFrame, ticks: DataFrame) -> DataFrame:
    """The provider's daily close next to the last tick of the same symbol and UTC day.

    Both sides are aggregated to one row per (symbol, day) before they meet, so
    the join moves two small tables, not the quotes.
    """
    bar = (
        bars.where(F.col("symbol").isNotNull() & F.col("Date").isNotNull())
        .groupBy("symbol", F.to_date("Date").alias("day"))
        .agg(F.max("Close").alias("bar_close"))
        .where(F.col("bar_close").isNotNull())
    )
    tick = (
        ticks.where(F.col("symbol").isNotNull() & F.col("ts").isNotNull() & F.col("price").isNotNull())
        .groupBy("symbol", F.to_date("ts").alias("day"))
        .agg(F.max_by("price", order_within("ts", F.date_trunc("day", "ts"), "tick_id")).alias("tick_close"))
    )
    return bar.join(tick, ["symbol", "day"], "inner").select(
        "symbol", "day", "bar_close", "tick_close", (F.col("bar_close") - F.col("tick_close")).alias("diff")
    )


def approx_symbol_count(ticks: DataFrame, log2_size: int = 14) -> DataFrame:
    """Estimated distinct symbols per venue and UTC day, with a standard error of 0.8 % (HyperLogLog).

    Each task keeps one small sketch per group and merges them after the
    shuffle, so memory is bounded per group whatever the row count.
    """
    return (
        ticks.where(F.col("ts").isNotNull())
        .groupBy("venue", F.to_date("ts").alias("day"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("symbol", log2_size)).cast("double").alias("distinct_symbols"))
    )


def approx_close_quantiles(ticks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate median and 95th percentile of prices per symbol.

    ``percentile_approx`` keeps a mergeable sketch per group; with accuracy
    10,000 the rank error is at most n / 10,000. NULL and NaN prices and NULL
    symbols are left out.
    """
    p = F.col("price")
    return (
        ticks.where(F.col("symbol").isNotNull() & p.isNotNull() & ~F.isnan(p))
        .groupBy("symbol")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx(p, [0.5, 0.95], accuracy).alias("_q"),
        )
        .select("symbol", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))
    )


def valuation_histogram(
    dim_company_df: DataFrame, low: float = 0.0, high: float = 1e12, buckets: int = 10
) -> DataFrame:
    """Company rows per equal-width valuation bucket (NULL valuation in a NULL bucket)."""
    b = width_bucket("valuation", low, high, buckets).alias("bucket")
    return dim_company_df.groupBy(b).agg(F.count(F.lit(1)).alias("companies"))


def companies_within_radius(localization: DataFrame, lat: float, lon: float, radius_mi: float) -> DataFrame:
    """Located companies within ``radius_mi`` miles of (lat, lon), with the distance."""
    d = haversine_distance("latitud", "longitud", F.lit(lat), F.lit(lon))
    return (
        localization.select("Symbol", "Name", "latitud", "longitud", d.alias("distance_mi"))
        .where(F.col("distance_mi").isNotNull() & (F.col("distance_mi") <= F.lit(radius_mi)) & ~F.isnan("distance_mi"))
    )


def bar_listing_exchange(bars: DataFrame, listing_periods: DataFrame) -> DataFrame:
    """Each bar with the exchange its symbol was listed on that UTC day.

    A listing period covers the days from ``listed_from`` up to, not including,
    ``listed_to`` (NULL: still open); periods without a start match nothing.
    A bar inside two overlapping periods appears once per period; a bar inside
    none keeps NULL exchange and listing. The join is an equi-join on the
    symbol with the day range as a residual condition, so Spark never compares
    a bar with another symbol's periods; it broadcasts the periods when their
    size allows, and splits a busy symbol's bars when it shuffles.
    """
    b = bars.where(F.col("symbol").isNotNull() & F.col("Date").isNotNull()).select(
        "symbol", "Date", "Close", F.to_date("Date").alias("_day")
    )
    p = listing_periods.where(F.col("listed_from").isNotNull()).select(
        F.col("symbol").alias("_sym"), "listing_id", "exchange", "listed_from", "listed_to"
    )
    cond = (
        (b["symbol"] == p["_sym"])
        & (b["_day"] >= p["listed_from"])
        & (p["listed_to"].isNull() | (b["_day"] < p["listed_to"]))
    )
    return b.join(p, cond, "left").select("symbol", "Date", "Close", "exchange", "listing_id")


def weekly_closes(bars: DataFrame) -> DataFrame:
    """Per symbol and week (Monday start, UTC): first open, last close, bar days and bar rows.

    Bars of one instant are first reduced to their largest Open and Close (NaN
    above all). The first open is the open of the earliest instant of the week
    that has one; the last close the close of the latest instant that has one.
    Both groupings aggregate partially before their shuffles, so a busy symbol
    costs one row per instant, then per week, and task.
    """
    rows = bars.where(F.col("symbol").isNotNull() & F.col("Date").isNotNull())
    per_instant = rows.groupBy("symbol", "Date").agg(
        F.max("Open").alias("open"), F.max("Close").alias("close"), F.count(F.lit(1)).alias("n")
    )
    return per_instant.groupBy("symbol", F.date_trunc("week", "Date").alias("week")).agg(
        F.min_by("open", F.when(F.col("open").isNotNull(), F.col("Date"))).alias("first_open"),
        F.max_by("close", F.when(F.col("close").isNotNull(), F.col("Date"))).alias("last_close"),
        F.count(F.lit(1)).alias("days"),
        F.sum("n").alias("bars"),
    )


def symbol_hygiene(ticks: DataFrame) -> DataFrame:
    """Quote symbols that are not in canonical form (upper case, no padding),
    with the canonical form and the number of rows carrying each spelling."""
    canonical = F.upper(F.trim(F.col("symbol")))
    return (
        ticks.where(F.col("symbol").isNotNull() & (F.col("symbol") != canonical))
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("symbol", F.upper(F.trim("symbol")).alias("canonical"), "rows")
    )


def fetch_daily_success(fetch_log: DataFrame) -> DataFrame:
    """Provider requests per UTC day of sending: total, successful (status 200) and the success share.

    Rows logged twice for one request count once.
    """
    ok = F.count_if(F.coalesce(F.col("status") == 200, F.lit(False)))
    requests = fetch_log.select("request_id", "requested_at", "status").distinct()
    return requests.groupBy(F.to_date("requested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        ok.alias("succeeded"),
        (ok / F.count(F.lit(1))).alias("success_share"),
    )


def tracked_coverage(watchlist: DataFrame, bars: DataFrame, profiles: DataFrame, locations: DataFrame) -> DataFrame:
    """For each tracked instrument: how many profile and location rows and bar
    instants it has, and its first and last bar. Symbols match exactly.

    Each source is first cut to the tracked symbols and reduced to one row per
    symbol, so neither grouping nor join meets the rest of the market.
    """
    tracked = watchlist.select("symbol")
    bars, profiles, locations = (t.join(tracked, "symbol", "left_semi") for t in (bars, profiles, locations))
    bar_stats = (
        bars.where(F.col("Date").isNotNull())
        .groupBy("symbol")
        .agg(F.count_distinct("Date").alias("bar_instants"), F.min("Date").alias("first_bar"), F.max("Date").alias("last_bar"))
    )
    prof = profiles.groupBy("symbol").agg(F.count(F.lit(1)).alias("profile_rows"))
    loc = locations.groupBy("symbol").agg(F.count(F.lit(1)).alias("location_rows"))
    out = watchlist.select("symbol", "label", "list_name", "slot")
    for stats in (prof, loc, bar_stats):
        out = out.join(stats, "symbol", "left")
    return out.select(
        "symbol",
        "label",
        "list_name",
        F.coalesce("profile_rows", F.lit(0)).alias("profile_rows"),
        F.coalesce("location_rows", F.lit(0)).alias("location_rows"),
        F.coalesce("bar_instants", F.lit(0)).alias("bar_instants"),
        "first_bar",
        "last_bar",
    )
