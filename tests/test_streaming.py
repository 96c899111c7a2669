"""Streaming jobs over a made-up quote feed, stopped and restarted halfway.

The final results must equal the same computation over all rows at once.
"""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from stockyard.schemas import TICKS
from stockyard.session import run_folder
from stockyard.streaming import silence
from stockyard.streaming import ticks as S
from stockyard.streaming.sinks import BatchLog

UTC = dt.timezone.utc


def made_up_ticks(n=600, seed=3):
    rng = random.Random(seed)
    base = dt.datetime(2024, 3, 1, 14, 30, tzinfo=UTC)
    rows = []
    for i in range(n):
        ts = base + dt.timedelta(seconds=rng.randint(0, 3 * 3600))
        lateness = rng.choice([0, 1, 5, 90, 4000, 3 * 86400])
        sym = rng.choice(["HOT", "HOT", "HOT", "AAA", "BBB", None, " aaa"])
        price = rng.choice([10.0, 11.0, float("nan"), None, 12.5])
        vol = rng.choice([100, None, 5])
        rows.append((i, sym, ts if rng.random() > 0.05 else None, price, vol, "X", ts + dt.timedelta(seconds=lateness)))
    rows.sort(key=lambda r: r[6])
    return rows


@pytest.fixture(scope="module")
def feed(spark):
    rows = made_up_ticks()
    half = len(rows) // 2
    return spark, rows[:half], rows[half:]


def run_twice(spark, first, second, start, read, compact=None):
    root = run_folder(spark, "stream-test")
    feed_dir, sink, checkpoint = f"{root}/feed", f"{root}/sink", f"{root}/checkpoint"
    for i, part in enumerate((first, second)):
        spark.createDataFrame(part, TICKS).write.parquet(f"{feed_dir}/slice-{i:03d}")
        stream = S.read_tick_stream(spark, f"{feed_dir}/slice-*")
        S.run_to_end(start(stream, sink, checkpoint))
        if compact is not None and i == 0:
            before = sorted(map(str, read(spark, sink).collect()))
            assert compact(spark, sink) is not None
            assert sorted(map(str, read(spark, sink).collect())) == before
    again = S.read_tick_stream(spark, f"{feed_dir}/slice-*")
    S.run_to_end(start(again, sink, checkpoint))
    return read(spark, sink)


def rows_of(df, key):
    return sorted((tuple("nan" if isinstance(v, float) and v != v else v for v in r) for r in df.collect()), key=lambda r: str(r[:key]))


def test_minute_bars_equal_batch(feed):
    spark, first, second = feed
    got = run_twice(spark, first, second, S.start_minute_bars, S.read_minute_bars, S.compact_minute_bars)
    batch = S.merge_minute_bars(S.minute_bar_partials(spark.createDataFrame(first + second, TICKS)))
    assert rows_of(got, 2) == rows_of(batch, 2)
    assert got.where(F.col("symbol") == "HOT").count() > 0


def test_last_price_equal_batch(feed):
    spark, first, second = feed
    got = run_twice(spark, first, second, S.start_last_price, S.read_last_price, S.compact_last_price)
    all_rows = spark.createDataFrame(first + second, TICKS)
    batch = (
        all_rows.where("symbol IS NOT NULL AND ts IS NOT NULL AND price IS NOT NULL")
        .groupBy("symbol")
        .agg(F.max_by(F.struct("ts", "price", "tick_id"), F.struct("ts", "tick_id")).alias("l"))
        .select("symbol", "l.ts", "l.price", "l.tick_id")
    )
    assert rows_of(got, 1) == rows_of(batch, 1)


def test_late_ticks_equal_batch(feed):
    spark, first, second = feed
    got = run_twice(spark, first, second, S.start_late_ticks, S.read_late_ticks, S.compact_late_ticks)
    all_rows = spark.createDataFrame(first + second, TICKS)
    late = (F.unix_micros("received_at") - F.unix_micros("ts")) > 60_000_000
    batch = (
        all_rows.where("symbol IS NOT NULL")
        .groupBy("symbol", F.date_trunc("hour", "received_at").alias("hour"))
        .agg(F.count(F.lit(1)).alias("ticks"), F.count_if(late).alias("late_ticks"))
    )
    assert rows_of(got, 2) == rows_of(batch, 2)


def test_empty_logs_read_as_empty_tables(spark):
    root = run_folder(spark, "stream-empty")
    assert S.read_minute_bars(spark, f"{root}/a").count() == 0
    assert S.read_last_price(spark, f"{root}/b").columns == ["symbol", "ts", "price", "tick_id"]
    assert S.read_late_ticks(spark, f"{root}/c").count() == 0


@pytest.fixture
def large_tables(spark):
    """Joins as for tables that are too large to broadcast unasked."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def tasks_reading(rows):
    return rows.groupBy(F.spark_partition_id()).count().count()


def test_one_batch_is_read_by_several_tasks(spark, large_tables):
    log = BatchLog(run_folder(spark, "batch-spread"))
    for _ in range(2):  # the second attempt repeats the batch
        log.writer()(spark.range(0, 1000, 1, 4), 0)
    assert log.read(spark).count() == 1000
    assert tasks_reading(log.read(spark)) > 1


def test_late_ticks_are_read_by_several_tasks_after_compaction(spark, large_tables):
    """Made-up counts of one hour, one row per symbol."""
    log = BatchLog(run_folder(spark, "late-spread"), S.LATE_TICKS_ROW)
    counts = ["string(id) AS symbol", "timestamp'2024-03-01 14:00:00' AS hour", "2L AS ticks", "1L AS late_ticks"]
    log.writer()(spark.range(0, 1000, 1, 4).selectExpr(*counts), 0)
    log.compact(spark, lambda rows: S.merge_late_ticks(rows).repartition(4))
    assert tasks_reading(log.read(spark)) > 1
    assert S.read_late_ticks(spark, log.path).agg(F.sum("ticks"), F.sum("late_ticks")).first() == (2000, 1000)


def at(day, hour, minute=0):
    return dt.datetime(2024, 3, day, hour, minute, tzinfo=UTC)


def test_silence_is_alerted_once_and_before_the_next_tick(spark):
    """Made-up arrivals from Friday 1 March to Monday 4 March, delivered in four batches."""
    arrived = [
        [("A", at(1, 14)), ("A", at(1, 15, 30)), ("B", at(1, 15, 59)), ("X", at(1, 16, 10))],
        [("X", at(1, 16, 45)), ("B", at(1, 16, 59)), (None, at(1, 17, 5))],
        [("A", at(1, 18)), ("B", at(1, 18)), ("A", at(1, 19)), ("X", at(2, 16)), ("X", at(2, 18))],
        [("A", at(4, 15)), ("A", at(4, 16)), ("X", at(4, 16, 30)), ("X", None)],
    ]
    root = run_folder(spark, "silence-test")
    tracked = spark.createDataFrame([("A",), ("B",), ("B",), (None,), ("C",)], "symbol string")
    rounds = []
    for i, batch in enumerate(arrived):
        rows = [(i, symbol, None, None, None, None, moment) for symbol, moment in batch]
        spark.createDataFrame(rows, TICKS).coalesce(1).write.parquet(f"{root}/feed/slice-{i}")
        stream = S.read_tick_stream(spark, f"{root}/feed/slice-*")
        S.run_to_end(silence.start_silence_alerts(stream, tracked, f"{root}/sink", f"{root}/checkpoint"))
        raised = silence.read_alerts(spark, f"{root}/sink")
        rounds.append({(r.symbol, r.a) for r in raised.select("symbol", F.date_format("silent_from", "d HH:mm").alias("a")).collect()})
        assert raised.count() == len(rounds[-1])
        if i == 2:
            silence.compact_silences(spark, f"{root}/sink")
    # By hand: a pause of exactly an hour (B from 17:00, A from 18:00 and on Monday) is no silence.
    assert rounds[0] == {("C", "1 15:00")}
    assert rounds[1] - rounds[0] == {("A", "1 15:30")}
    assert rounds[2] - rounds[1] == {("B", "1 16:59"), ("A", "1 19:00"), ("B", "1 18:00")}
    assert rounds[3] - rounds[2] == {("B", "4 15:00"), ("C", "4 15:00")}
    spans = [F.date_format(c, "d HH:mm").alias(c) for c in ("silent_from", "silent_until")]
    final = sorted(tuple(r) for r in silence.read_silences(spark, f"{root}/sink", tracked).select("symbol", *spans).collect())
    assert final == [
        ("A", "1 15:30", "1 18:00"),
        ("A", "1 19:00", "1 21:00"),
        ("B", "1 16:59", "1 18:00"),
        ("B", "1 18:00", "1 21:00"),
        ("B", "4 15:00", "4 16:30"),
        ("C", "1 15:00", "1 21:00"),
        ("C", "4 15:00", "4 16:30"),
    ]


def test_silences_of_an_empty_feed(spark):
    tracked = spark.createDataFrame([("A",)], "symbol string")
    assert silence.read_silences(spark, f"{run_folder(spark, 'silence-empty')}/sink", tracked).count() == 0
