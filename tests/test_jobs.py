"""Jobs without a DuckDB statement, checked by exact expectations, round trips
or brute force over the landed tables."""

import datetime as dt
import math

from pyspark.sql import functions as F

from stockyard.checks import layers
from stockyard.checks.suite import evaluate, schema
from stockyard.jobs import checks, models, operators
from stockyard.plans import profiles, quotes
from stockyard.plans.analytics import drop_redelivered_ticks
from stockyard.schemas import TICKS
from stockyard.session import run_folder
from stockyard.sources.catalog import Warehouse
from stockyard.sources.tables import read_table
from stockyard.streaming.sinks import BatchLog


def test_schema_checks_on_landed_profiles(spark, sf001):
    assert {tuple(r) for r in checks.check_required_columns(spark, sf001).collect()} == {(c, True) for c in layers.RAW_COMPANIES_TYPES}
    types = checks.check_column_types(spark, sf001).collect()
    assert all(r.passed and r.actual_type == r.expected_type for r in types) and len(types) == 8
    assert [tuple(r) for r in checks.check_suite_sources(spark, sf001).collect()] == [
        ("raw_stocks", "schema", None, 0, True),
        ("raw_companies", "schema", None, 0, True),
    ]


def test_schema_checks_see_a_renamed_and_retyped_column(spark, sf001):
    profiles_df = read_table(spark, sf001, "profiles").withColumnRenamed("zip", "ZIP").withColumn("enterpriseValue", F.col("enterpriseValue").cast("double"))
    out = evaluate(spark, [("raw_companies", profiles_df, [schema(layers.RAW_COMPANIES_TYPES)])]).collect()
    assert (out[0].value, out[0].passed) == (1, False)


def test_warehouse_summary_agrees_with_the_suites(spark, sf001):
    summary = {r.layer: (r.checks, r.failed, r.status) for r in models.build_warehouse(spark, sf001).collect()}
    transform = checks.check_suite_transform(spark, sf001).collect()
    failed = sum(1 for r in transform if not r.passed)
    assert summary["sources"] == (2, 0, "passed")
    assert summary["transform"] == (15, failed, "failed" if failed else "passed")
    assert summary["report"][2] == ("skipped" if failed else "passed")


def test_deduplicate_is_idempotent(spark, sf001):
    once = operators.deduplicate(spark, sf001)
    twice = drop_redelivered_ticks(once)
    assert once.count() == twice.count()
    assert once.select("tick_id").subtract(twice.select("tick_id")).count() == 0


def test_generate_series_runs_to_the_largest_row_count(spark, sf001):
    n = read_table(spark, sf001, "fetch_log").agg(F.max("rows_returned")).first()[0]
    got = operators.generate_series(spark, sf001)
    assert got.count() == n and got.agg(F.min("generated_number"), F.max("generated_number")).first() == (1, n)


def test_merge_is_idempotent(spark, sf001):
    payloads = read_table(spark, sf001, "profile_payloads")
    merged = profiles.merge_latest(None, profiles.usable_profiles(payloads))
    root = run_folder(spark, "merge-test")
    merged.write.parquet(f"{root}/v0")
    stored = spark.read.parquet(f"{root}/v0")
    again = profiles.merge_latest(stored, profiles.usable_profiles(payloads))
    assert again.exceptAll(stored).count() == 0 and stored.exceptAll(again).count() == 0
    older = profiles.merge_latest(stored, profiles.usable_profiles(payloads.where("fetched_at < '2024-03-01'")))
    assert older.exceptAll(stored).count() == 0


def test_clean_quotes_stay_clean(spark, odd):
    judged = quotes.judged_quotes(read_table(spark, odd, "ticks"))
    clean = judged.where("reason IS NULL").drop("reason")
    assert 0 < clean.count() < judged.count()
    assert quotes.judged_quotes(clean).where("reason IS NOT NULL").count() == 0


def test_repeated_load_changes_no_bar(spark):
    def ticks(*rows):
        at = [(i, s, dt.datetime(2024, 1, 31, h, tzinfo=dt.timezone.utc), p) for i, s, h, p in rows]
        return spark.createDataFrame(at, "tick_id long, symbol string, ts timestamp, price double")

    log = BatchLog(run_folder(spark, "bars-test"), quotes.BAR_PIECE)
    assert quotes.merged_bars(log, spark).count() == 0
    loads = {202401: ticks((1, "A", 10, 5.0), (2, "A", 12, 6.0), (3, "B", 9, 1.0)), 202402: ticks((4, "A", 9, 4.0), (5, "A", 13, 7.0))}
    for _ in range(2):
        for month, arrived in loads.items():
            log.writer(quotes.bar_pieces)(arrived, month)
        got = {r.symbol: (r.Open, r.Close, r.first_close, r.loads) for r in quotes.merged_bars(log, spark).collect()}
        assert got == {"A": (4.0, 7.0, 6.0, 2), "B": (1.0, 1.0, 1.0, 1)}


def test_quotes_are_stored_when_all_or_none_are_clean(spark):
    wh = Warehouse(spark, "clean_quotes_test")
    at = dt.datetime(2024, 1, 31, 9, tzinfo=dt.timezone.utc)
    for price, sizes in ((2.0, [1, 0]), (-2.0, [0, 1])):
        feed = spark.createDataFrame([(1, " a ", at, price, 5, "X", at)], TICKS)
        stored = quotes.clean_quotes(wh, feed)
        assert [t.count() for t in stored] == sizes and stored[0].columns == feed.columns
        assert [wh.table(t).count() for t in ("quotes", "rejected_quotes")] == sizes
