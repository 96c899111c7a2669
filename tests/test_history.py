"""Quote flow, request load, archive care and market history on rows made up for the tests."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from stockyard.jobs.common import one
from stockyard.plans import archive_care, market_history, neighbours, quote_flow, request_load
from stockyard.schemas import RAW_LOCALS, RAW_STOCKS, TICKS
from stockyard.sources.catalog import Warehouse

UTC = dt.timezone.utc
START = dt.datetime(2024, 3, 1, 23, 0, tzinfo=UTC)


def made_up_quotes(spark, n=400):
    rng = random.Random(6)
    rows = []
    for i in range(n):
        ts = START + dt.timedelta(minutes=rng.choice((rng.randrange(2000), 30 * rng.randrange(60))))
        price = rng.choice((1.5, 2.0, 4.0, 0.0, float("nan"), None))
        rows.append((i, rng.choice(("AA", "AA", "AA", "B", None)), rng.choice((ts, ts, ts, None)), price, 5, rng.choice(("X", "X", "X", "Y", None)), ts))
    return spark.createDataFrame(rows, TICKS), rows


@pytest.mark.parametrize("piece_minutes", [7, 90, 100_000])
def test_other_venues_are_found_across_pieces(spark, piece_minutes):
    ticks, rows = made_up_quotes(spark)
    used = sorted((r for r in rows if r[1] and r[2] and r[5] and r[3] and r[3] > 0), key=lambda r: (r[2], r[0]))
    expected = {}
    for i, r in enumerate(used):
        expected[r[0]] = next(((q[5], q[3]) for q in reversed(used[:i]) if q[1] == r[1] and q[5] != r[5]), (None, None))
    got = quote_flow.cross_venue_quotes(ticks, piece_minutes).collect()
    assert {r.tick_id: (r.other_venue, r.other_price) for r in got} == expected and len(got) == len(expected)
    assert quote_flow.cross_venue_quotes(ticks.limit(0)).count() == 0


def test_sessions_end_after_exactly_half_an_hour(spark):
    minutes = [0, 29, 58, 88, 117, 200]  # gaps of 29, 29, 30, 29 and 83 minutes
    rows = [(i, "AA", START + dt.timedelta(minutes=m), None, None if m else 3, "X", START) for i, m in enumerate(minutes)]
    got = quote_flow.quote_sessions(spark.createDataFrame(rows + [(9, None, START, 1.0, 1, "X", START)], TICKS))
    assert sorted((r.ticks, r.volume) for r in got.collect()) == [(1, None), (2, None), (3, 3)]


def test_estimated_symbols_stay_close_to_the_exact_number(spark, sf001):
    ticks = one(spark, sf001, "ticks")
    many = ticks.withColumn("symbol", F.concat("symbol", (F.col("tick_id") % 97).cast("string")))
    wh = Warehouse(spark, "daily_symbols_test")
    got = {r.day: r for r in quote_flow.active_symbols(quote_flow.store_daily_symbols(wh, many), (7, 30)).collect()}
    pairs = many.where("symbol IS NOT NULL AND ts IS NOT NULL").select("symbol", F.to_date("ts").alias("day")).distinct().toPandas()
    for day in list(got)[::40]:
        for days in (7, 30):
            exact = pairs[(pairs.day <= day) & (pairs.day > day - dt.timedelta(days=days))].symbol.nunique()
            assert abs(got[day][f"last_{days}"] / exact - 1) < 0.05


def test_request_peaks_of_long_and_empty_requests(spark):
    hour = 3_600_000
    rows = [(1, 0, 5 * hour), (2, 59, hour), (3, 60, 0), (4, 61, hour), (4, 61, hour), (5, 121, None), (6, 240, 60_000)]
    log = spark.createDataFrame([(i, "http://h/x", START + dt.timedelta(minutes=m), e) for i, m, e in rows], "request_id int, url string, requested_at timestamp, elapsed_ms long")
    (got,) = request_load.request_peaks(log).collect()
    assert (got.requests, got.max_in_flight, got.max_per_hour) == (6, 3, 3)
    assert got.busiest_from.astimezone(UTC) == START + dt.timedelta(minutes=59)


def test_refetch_plan_is_empty_once_its_days_are_delivered(spark, odd):
    bars, periods = one(spark, odd, "bars"), one(spark, odd, "listing_periods")
    plan = archive_care.refetch_plan(bars, periods)
    days = bars.where("symbol IS NOT NULL AND Date IS NOT NULL").select(F.to_date("Date").alias("day")).distinct()
    wanted = plan.join(days, F.col("day").between(F.col("first_day"), F.col("last_day")))
    delivered = wanted.select(F.col("day").cast("timestamp").alias("Date"), F.lit(1.0).alias("Open"), F.lit(1.0).alias("Close"), "symbol")
    assert plan.count() > 0 and archive_care.refetch_plan(bars.unionByName(delivered), periods).count() == 0
    assert archive_care.refetch_plan(bars.limit(0), periods).count() == 0


def test_accounts_add_up_to_the_raw_rows(spark, odd):
    tables = {"raw_stocks": "bars", "raw_companies": "profiles", "raw_locals": "locations"}
    raw = [one(spark, odd, t) for t in tables.values()]
    totals = {r.table_name: r.n for r in archive_care.raw_row_accounting(*raw).groupBy("table_name").agg(F.sum("row_count").alias("n")).collect()}
    assert totals == {name: df.count() for name, df in zip(tables, raw)}


def test_a_fall_ends_with_the_next_high(spark):
    closes = [10.0, 9.5, 8.9, 8.9, 10.0, 9.0, 9.1]
    bars = [(START + dt.timedelta(days=20 * i), 1.0, c, "AA") for i, c in enumerate(closes)]
    got = market_history.price_falls(spark.createDataFrame(bars + bars[:3] + [(None, 1.0, 1.0, "AA")], RAW_STOCKS))
    rows = sorted((r.peak_close, r.low_close, r.low_date.astimezone(UTC), r.recovered_date is None, r.within_month) for r in got.collect())
    assert rows == [(10.0, 8.9, bars[2][0], False, False), (10.0, 9.0, bars[5][0], True, False)]


def test_nearest_companies_match_all_pairs(spark):
    rng = random.Random(8)
    rows = [(f"C{i:03d}", rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(60)]
    rows += [(f"D{i:03d}", 48 + rng.gauss(0, 0.01), 2 + rng.gauss(0, 0.01)) for i in range(80)]  # a city
    rows += [(f"E{i:03d}", -33.5, 151.25) for i in range(30)]  # one building
    rows += [("W", 10.0, 179.9), ("X", 10.0, -179.9), ("Y", 89.9, 0.0), ("Z", 89.9, 180.0), ("W", -80.0, 5.0), rows[0]]
    bad = [(None, 1.0, 1.0), ("bad", 91.0, 0.0), ("bad", float("nan"), 0.0), ("bad", 0.0, None)]

    def miles(a, b):
        (p1, l1), (p2, l2) = (map(math.radians, x) for x in (a, b))
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((l2 - l1) / 2) ** 2
        return round(2 * 3961.0 * math.asin(math.sqrt(min(h, 1.0))), 6)

    homes = {}
    for symbol, *place in rows:
        homes.setdefault(symbol, []).append(place)
    got = {}
    for r in neighbours.nearest_companies(spark.createDataFrame(rows + bad, RAW_LOCALS)).orderBy("symbol", "rank").collect():
        got.setdefault(r.symbol, []).append((r.distance_mi, r.neighbour))
    assert set(got) == set(homes)
    for symbol, places in homes.items():
        others = sorted((min(miles(a, b) for a in places for b in q), o) for o, q in homes.items() if o != symbol)[:5]
        assert [d for d, _ in got[symbol]] == pytest.approx([d for d, _ in others], abs=2e-6)
    assert [n for _, n in got["E010"]] == ["E000", "E001", "E002", "E003", "E004"]
    assert neighbours.nearest_companies(spark.createDataFrame(bad, RAW_LOCALS)).count() == 0
