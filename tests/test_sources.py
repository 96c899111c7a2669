"""Sources and sinks: CSV round trips, catalog tables, JDBC, per-symbol fetches and bars from quotes."""

import datetime as dt
import math

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockyard.schemas import RAW_COMPANIES, RAW_STOCKS, TICKS
from stockyard.session import run_folder
from stockyard.sources import market
from stockyard.sources.catalog import Warehouse
from stockyard.sources.csv_files import load_csv, read_csv, write_csv

UTC = dt.timezone.utc


def test_csv_round_trip_keeps_awkward_values(spark):
    # Company rows made up for the test.
    rows = [
        ('Alpha, "The" Inc.', " City\r\nof \"X\"\n", "", "01234", "Zürich", "Oil & Gas E&P", 3_500_000_000_000, "AAA"),
        ("Beta  AG  ", None, None, "12345-6789", "germany", "Banks—Regional", -5, "B.L"),
        (None, None, None, "K1Q 2Z3", None, None, None, None),
    ]
    df = spark.createDataFrame(rows, RAW_COMPANIES)
    folder = f"{run_folder(spark, 'csv-test')}/profiles"
    write_csv(df, folder)
    assert write_csv(df, folder) == folder
    assert sorted(map(str, read_csv(spark, folder, RAW_COMPANIES).collect())) == sorted(map(str, df.collect()))


def test_any_reader_sees_only_the_last_write(spark):
    folder = f"{run_folder(spark, 'csv-test')}/numbers"
    write_csv(spark.range(5).selectExpr("id", "id AS again"), folder)
    write_csv(spark.range(7, 10).selectExpr("id", "id AS again"), folder)
    plain = spark.read.option("header", True)
    for reader in (plain, plain.option("recursiveFileLookup", True)):
        assert sorted(r.id for r in reader.csv(folder).collect()) == ["7", "8", "9"]
    write_csv(plain.csv(folder).where("id > 7"), folder)  # from the folder itself
    assert sorted(r.id for r in plain.csv(folder).collect()) == ["8", "9"]
    with pytest.raises(Exception):
        write_csv(plain.csv(folder).withColumn("id", F.raise_error(F.lit("stopped while writing"))), folder)
    assert plain.csv(folder).count() == 2


def test_files_are_split_unless_a_field_spans_lines(spark):
    schema = "id long, note string"
    folder = run_folder(spark, "csv-split")
    notes = spark.range(0, 20_000, 1, 1).selectExpr("id", """concat('says "', id, '", twice ""') AS note""")
    write_csv(notes, f"{folder}/plain")
    write_csv(notes.withColumn("note", F.concat("note", F.lit("\nmore"))), f"{folder}/lines")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        plain, lines = (read_csv(spark, f"{folder}/{n}", StructType.fromDDL(schema)) for n in ("plain", "lines"))
        assert plain.rdd.getNumPartitions() > 3 and lines.rdd.getNumPartitions() == 1
        assert plain.exceptAll(notes).count() == 0 and plain.count() == lines.count() == 20_000
        assert lines.where("note LIKE '%\nmore'").count() == 20_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_each_fetch_reads_its_own_symbol_only(spark):
    symbols = ["AB", "ab", " AB", "A/B", "X=F", "Ü%2F", ""]
    rows = [(s, float(i)) for i, s in enumerate(symbols) for _ in range(3)] + [(None, 9.0)]
    archive = run_folder(spark, "archive-test")
    market.write_archive(spark.createDataFrame(rows, "symbol string, price double"), archive)
    fetch = market.archive_fetcher(archive, ["symbol", "price"])
    for i, symbol in enumerate(symbols):
        assert [r for b in fetch(symbol) for r in b.to_pylist()] == [{"symbol": symbol, "price": float(i)}] * 3
    assert fetch("none of them") is None
    broken = spark._jvm.org.apache.hadoop.fs.Path(f"{archive}/{market._symbol_folder('ab')}/broken.parquet")
    broken.getFileSystem(spark._jsc.hadoopConfiguration()).create(broken).close()
    assert sum(b.num_rows for b in fetch("AB")) == 3  # the other folder is not touched
    with pytest.raises(pa.ArrowInvalid):
        list(fetch("ab"))


def test_csv_round_trip_keeps_instants_and_doubles(spark):
    rows = [
        (dt.datetime(2024, 6, 3, 4, 0, 0, 123456, tzinfo=UTC), float("nan"), 0.1 + 0.2, " ABC "),
        (None, None, -1e-300, None),
        (dt.datetime(2024, 1, 1, tzinfo=dt.timezone(dt.timedelta(hours=5))), 1e22, -0.0, ""),
    ]
    df = spark.createDataFrame(rows, RAW_STOCKS)
    path = write_csv(df, f"{run_folder(spark, 'csv-test')}/bars")
    got = sorted(read_csv(spark, path, RAW_STOCKS).collect(), key=str)
    want = sorted(df.collect(), key=str)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g.Date == w.Date and g.symbol == w.symbol
        for a, b in ((g.Open, w.Open), (g.Close, w.Close)):
            assert (a is None and b is None) or (math.isnan(a) and math.isnan(b)) or a == b


def test_load_csv_replaces_the_table_and_fails_on_bad_rows(spark):
    wh = Warehouse(spark, "csv_load_test", root=run_folder(spark, "csv-load"))
    df = spark.createDataFrame([("A", None, None, "00501", "US", "X", 1, "AAA")], RAW_COMPANIES)
    path = write_csv(df, f"{run_folder(spark, 'csv-test')}/p")
    assert load_csv(spark, path, RAW_COMPANIES, "raw_companies", warehouse=wh).collect()[0].zip == "00501"
    assert load_csv(spark, path, RAW_COMPANIES, "raw_companies", warehouse=wh, encoding="ISO-8859-1").count() == 1
    bad = spark.createDataFrame([("A", "B", "C", "D", "E", "F", "not-a-number", "AAA")], ",".join(f"c{i} string" for i in range(8)))
    bad_path = write_csv(bad.toDF(*RAW_COMPANIES.fieldNames()), f"{run_folder(spark, 'csv-test')}/bad")
    with pytest.raises(Exception):
        load_csv(spark, bad_path, RAW_COMPANIES, "raw_companies", warehouse=wh).collect()
    assert wh.table("raw_companies").count() == 1


def _ticks(spark):
    """Quotes made up for the test."""

    def t(d, h, m=0):
        return dt.datetime(2024, 12, d, h, m, tzinfo=UTC)

    rows = [
        (1, "AAA", t(30, 15), 10.0, 5, "X", t(30, 15)),
        (2, "AAA", t(30, 15), 11.0, 5, "X", t(30, 15)),
        (3, "AAA", t(30, 20), 12.0, 5, "X", t(30, 20)),
        (4, "AAA", t(30, 20), 13.0, 5, "X", t(30, 21)),
        (5, "AAA", t(31, 1), float("nan"), 5, "X", t(31, 1)),
        (6, "AAA", None, 99.0, 5, "X", t(31, 2)),
        (7, "AAA", t(31, 2), None, 5, "X", t(31, 2)),
        (8, "aaa", t(31, 2), 1.0, 5, "X", t(31, 2)),
        (9, "BBB", t(20, 2), 1.0, 5, "X", t(20, 2)),
        (10, None, t(31, 3), 1.0, 5, "X", t(31, 3)),
    ]
    return spark.createDataFrame(rows, TICKS)


def test_price_bars_ties_and_filters(spark):
    ticks = _ticks(spark)
    symbols = spark.createDataFrame([("AAA",), ("BBB",), (None,)], "symbol string")
    bars = market.price_bars(ticks, symbols, as_of=dt.datetime(2025, 1, 1), period="5d")
    got = {(r.symbol, r.Date.day): (r.Open, r.Close) for r in bars.collect()}
    assert set(got) == {("AAA", 30), ("AAA", 31)}
    assert got[("AAA", 30)] == (10.0, 13.0)
    assert math.isnan(got[("AAA", 31)][0])
    closes = market.close_series(ticks, symbols, as_of=dt.datetime(2025, 1, 1, tzinfo=UTC), period="1mo")
    assert closes.columns == ["Date", "Close", "simbolo"] and closes.count() == 3


def test_period_start():
    as_of = dt.datetime(2025, 1, 1, tzinfo=UTC)
    assert market.period_start(as_of, "3mo") == dt.datetime(2024, 10, 1, tzinfo=UTC)
    assert market.period_start(as_of, "5d") == dt.datetime(2024, 12, 27, tzinfo=UTC)
    assert market.period_start(as_of, "1y") == dt.datetime(2024, 1, 1, tzinfo=UTC)
    assert market.period_start(as_of, "2wk") == dt.datetime(2024, 12, 18, tzinfo=UTC)
    with pytest.raises(ValueError):
        market.period_start(as_of, "3q")
    month_end = dt.datetime(2025, 3, 31, tzinfo=UTC)
    assert market.period_start(month_end, "1mo") == dt.datetime(2025, 2, 28, tzinfo=UTC)
    assert market.period_start(dt.datetime(2024, 2, 29, tzinfo=UTC), "1y") == dt.datetime(2023, 2, 28, tzinfo=UTC)


def test_company_profiles(spark):
    # Provider responses made up for the test.
    payloads = spark.createDataFrame(
        [
            (1, "AAA", '{"shortName": "A \\"Q\\" Inc.", "zip": "01234", "enterpriseValue": 5, "city": null}'),
            (2, "AAA", '{"shortName": 7, "enterpriseValue": "5"}'),
            (3, None, "{}"),
            (4, "BBB", "{broken"),
            (5, "CCC", None),
        ],
        "fetch_id long, symbol string, payload string",
    )
    got = {r.symbol: r for r in market.company_profiles(payloads).collect() if r.symbol}
    assert got["AAA"].shortName in ('A "Q" Inc.', None)
    rows = market.company_profiles(payloads).collect()
    assert len(rows) == 5
    first = [r for r in rows if r.enterpriseValue == 5]
    assert len(first) == 1 and first[0].shortName == 'A "Q" Inc.' and first[0].zip == "01234" and first[0].city is None


def test_fetch_per_symbol_runs_on_executors(spark):
    symbols = spark.createDataFrame([("AAA",), ("BBB",), ("AAA",), (None,)], "symbol string")

    def fetch(sym):
        # Made-up provider: two bars per symbol, one NaN close.
        return pa.table(
            {
                "Date": pa.array([dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 3)], pa.timestamp("us", tz="UTC")),
                "Open": [1.0, 2.0],
                "Close": [float("nan"), 3.0],
                "symbol": [sym, sym],
            }
        )

    out = market.fetch_per_symbol(symbols, fetch, RAW_STOCKS, partitions=3)
    rows = out.collect()
    assert len(rows) == 4
    assert sum(1 for r in rows if r.Close is not None and math.isnan(r.Close)) == 2
