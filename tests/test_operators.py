"""Reshaping, deduplication, unions and ordered neighbours on small made-up tables."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stockyard.operators import reshape, unions
from stockyard.operators.dedup import deduplicate
from stockyard.operators.ordered import with_number, with_previous
from stockyard.session import run_folder
from stockyard.sources.catalog import Warehouse


def test_pivot_fills_absent_cells_with_else_value(spark):
    rows = [("ORVL", "XNAS"), ("ORVL", "O'Dark"), ("KEST.L", "XNAS"), (None, "XNAS"), ("KEST.L", None)]
    df = spark.createDataFrame(rows, "symbol string, venue string")
    out = reshape.pivot(df, ["symbol"], "venue", ["XNAS", "O'Dark"])
    assert out.columns == ["symbol", "XNAS", "O'Dark"]
    assert {r[0]: (r[1], r[2]) for r in out.collect()} == {"ORVL": (1, 1), "KEST.L": (1, 0), None: (1, 0)}


def test_pivot_options(spark):
    df = spark.createDataFrame([(1, 5), (1, 5), (1, 7), (2, 3)], "k int, v int")
    out = reshape.pivot(df, ["k"], "v", [5], agg="count", distinct=True, then_value=F.lit("x"), else_value=None, prefix="p_")
    assert {r["k"]: r["p_5"] for r in out.collect()} == {1: 1, 2: 0}
    big = reshape.pivot(df, ["k"], "v", [4], cmp=">", agg="max", then_value=1, else_value=0, suffix="_hi")
    assert {r["k"]: r["4_hi"] for r in big.collect()} == {1: 1, 2: 0}
    with pytest.raises(ValueError):
        reshape.pivot(df, ["k"], "v", [1], cmp="~")


def test_pivot_takes_any_aggregate_function(spark):
    df = spark.createDataFrame([("A", "XNAS", 1.0), ("A", "XNAS", 5.0), ("A", "XNAS", 9.0), ("A", "XLON", 7.0)], "symbol string, venue string, price double")
    out = reshape.pivot(df, ["symbol"], "venue", ["XNAS", "XLON"], agg=F.median, then_value=F.col("price"), else_value=None)
    assert [tuple(r) for r in out.collect()] == [("A", 5.0, 7.0)]


def test_unpivot_keeps_nulls_and_casts(spark):
    df = spark.createDataFrame(
        [("ORVL", "XNAS", 12.5, None), ("KEST.L", None, None, 0), (None, "", 3.0, 400)],
        "symbol string, venue string, price double, volume bigint",
    )
    out = reshape.unpivot(df, exclude=["symbol"], field_name="field", value_name="reading")
    assert out.columns == ["symbol", "field", "reading"]
    assert {(r.symbol, r.field): r.reading for r in out.collect()} == {
        ("ORVL", "venue"): "XNAS",
        ("ORVL", "price"): "12.5",
        ("ORVL", "volume"): None,
        ("KEST.L", "venue"): None,
        ("KEST.L", "price"): None,
        ("KEST.L", "volume"): "0",
        (None, "venue"): "",
        (None, "price"): "3.0",
        (None, "volume"): "400",
    }


def test_pivot_then_unpivot_round_trip(spark):
    rng = random.Random(7)
    rows = [(rng.choice("abc"), rng.choice(["x", "y", "z"])) for _ in range(200)]
    df = spark.createDataFrame(rows, "k string, v string")
    wide = reshape.pivot(df, ["k"], "v", ["x", "y", "z"])
    long = reshape.unpivot(wide, cast_to="bigint", exclude=["k"], field_name="v", value_name="n").where("n > 0")
    expected = df.groupBy("k", "v").agg(F.count(F.lit(1)).alias("n"))
    assert sorted(map(tuple, long.collect())) == sorted(map(tuple, expected.collect()))


def test_select_except_ignores_case(spark):
    df = spark.createDataFrame([("ORVL", 1.0, 2.0)], "symbol string, OPEN double, Close double")
    assert reshape.select_except(df, ["open", "CLOSE"], prefix="raw_", suffix="_v1").columns == ["raw_symbol_v1"]
    assert reshape.select_except(df, ["SYMBOL", "open", "close"]).columns == []


def test_blank_to_null_table(spark):
    df = spark.createDataFrame([("", " ", 0), (None, "x", None)], "a string, b string, c int")
    assert [tuple(r) for r in reshape.blank_to_null(df).collect()] == [(None, " ", 0), (None, "x", None)]


def test_column_values_where_and_order(spark):
    quotes = [("XNAS", 10)] * 2 + [("XLON", 10)] + [(None, 10)] * 2 + [("XPAR", 0)] * 3
    df = spark.createDataFrame(quotes, "venue string, volume int")
    traded = reshape.column_values(df, "venue", where="volume > 0").collect()
    assert sorted(map(tuple, traded[:2]), key=str) == [("XNAS", 2), (None, 2)] and tuple(traded[2]) == ("XLON", 1)
    assert [r[0] for r in reshape.column_values(df, "venue", max_records=1).collect()] == ["XPAR"]
    assert reshape.column_values(df, "venue", order_by="min(volume) asc").first()[0] == "XPAR"
    assert reshape.column_values(df, "venue", order_by="count(*)").first()[0] == "XLON"


def test_generate_series(spark):
    assert [r[0] for r in reshape.generate_series(spark, 10).orderBy("generated_number").collect()] == list(range(1, 11))
    for bad in (0, -1, None):
        with pytest.raises(ValueError):
            reshape.generate_series(spark, bad)


def test_date_spine(spark):
    days = reshape.date_spine(spark, "day", dt.date(2024, 1, 1), dt.date(2024, 1, 10))
    assert days.columns == ["date_day"]
    assert [r[0] for r in days.orderBy("date_day").collect()] == [dt.date(2024, 1, d) for d in range(1, 10)]
    months = reshape.date_spine(spark, "month", dt.date(2024, 1, 31), dt.date(2024, 4, 1))
    assert [r[0] for r in months.orderBy("date_month").collect()] == [dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 31)]
    assert reshape.date_spine(spark, "month", dt.date(2024, 1, 31), dt.date(2024, 2, 1)).count() == 1
    weeks = reshape.date_spine(spark, "week", dt.date(2024, 1, 1), dt.date(2024, 1, 16))
    assert weeks.count() == 2
    quarters = reshape.date_spine(spark, "quarter", dt.date(2024, 2, 15), dt.date(2025, 1, 1))
    assert [r[0] for r in quarters.orderBy("date_quarter").collect()] == [dt.date(2024, m, 15) for m in (2, 5, 8, 11)]
    with pytest.raises(ValueError):
        reshape.date_spine(spark, "day", dt.date(2024, 1, 1), dt.date(2024, 1, 1))
    hours = reshape.date_spine(spark, "hour", dt.datetime(2024, 1, 1, 22, 30), dt.date(2024, 1, 2))
    got = [r[0] for r in hours.orderBy("date_hour").collect()]
    assert got == [dt.datetime(2024, 1, 1, 22, 30), dt.datetime(2024, 1, 1, 23, 30)]


def test_deduplicate_keeps_null_keys_and_is_idempotent(spark):
    nan = float("nan")
    df = spark.createDataFrame(
        [("ORVL", "XNAS", 10.0), ("ORVL", "XNAS", 12.0), ("ORVL", None, 9.0), (None, "XLON", 4.0), (None, "XLON", 6.0)]
        + [("CL=F", "XNYM", nan)] * 2,
        "symbol string, venue string, price double",
    )
    highest = deduplicate(df, ["symbol", "venue"], [F.desc("price")])
    expected = [("ORVL", "XNAS", 12.0), ("ORVL", None, 9.0), (None, "XLON", 6.0), ("CL=F", "XNYM", nan)]
    assert sorted(map(str, map(tuple, highest.collect()))) == sorted(map(str, expected))
    assert deduplicate(highest, ["symbol", "venue"], [F.desc("price")]).count() == len(expected)


def test_union_relations_first_type_wins(spark):
    profiles = spark.createDataFrame([("ORVL", "94043", "US"), ("KEST.L", None, "GB")], "symbol string, zip string, country string")
    offices = spark.createDataFrame([("MIRA", 51.5, 75001)], "SYMBOL string, lat double, zip int")
    out = unions.union_relations([("profiles", profiles), ("offices", offices)])
    assert out.columns == ["source_relation", "symbol", "zip", "country", "lat"]
    assert dict(out.dtypes)["zip"] == "string"
    assert {r.symbol: tuple(r) for r in out.collect()} == {
        "ORVL": ("profiles", "ORVL", "94043", "US", None),
        "KEST.L": ("profiles", "KEST.L", None, "GB", None),
        "MIRA": ("offices", "MIRA", "75001", None, 51.5),
    }


def test_union_relations_filters_and_errors(spark):
    bars = spark.createDataFrame([(1, "ORVL")], "day int, Symbol string")
    ticks = spark.createDataFrame([(2, "XNAS")], "day int, venue string")
    both = [("bars", bars), ("ticks", ticks)]
    assert unions.union_relations(both, include=["SYMBOL"], source_column_name=None).columns == ["Symbol"]
    assert unions.union_relations(both, exclude=["day"], where="day > 1").count() == 1
    assert dict(unions.union_relations(both, column_override={"DAY": "bigint"}).dtypes)["day"] == "bigint"
    with pytest.raises(ValueError):
        unions.union_relations(both, include=["day"], exclude=["day"])
    with pytest.raises(ValueError):
        unions.union_relations(both, include=["nothing"])


def test_union_by_pattern(spark):
    def bars(*closes):
        return spark.createDataFrame([("ORVL", c) for c in closes], "symbol string, close double")

    wh = Warehouse(spark, "shard_test")
    wh.replace_all({"bars_q1": bars(1.0, 2.0), "BARS_Q2": bars(3.0), "bars_copy": bars(1.0, 2.0, 3.0), "quotes_q1": bars(9.0)})
    found = unions.relations_by_pattern(spark, "shard_test", "BARS_%", exclude="bars_copy")
    assert [table for _, table in found] == ["bars_q1", "bars_q2"]
    out = unions.union_by_pattern(spark, "shard_test", "bars_q_", source_column_name="quarter")
    assert sorted(tuple(r) for r in out.collect()) == [("bars_q1", "ORVL", 1.0), ("bars_q1", "ORVL", 2.0), ("bars_q2", "ORVL", 3.0)]
    assert [table for _, table in unions.relations_by_prefix(spark, "shard_test", "quo")] == ["quotes_q1"]
    with pytest.raises(ValueError):
        unions.union_by_pattern(spark, "shard_test", "nothing%")


@pytest.mark.parametrize("rows_per_range", [100, 100_000])
@pytest.mark.parametrize("group_by", [[], ["g"]])
def test_previous_value_matches_a_single_window(spark, group_by, rows_per_range):
    rng = random.Random(11)
    rows = []
    for _ in range(3000):
        g = "hot" if rng.random() < 0.4 else rng.choice(["a", "b", None])
        rows.append((g, rng.randint(0, 500) if rng.random() > 0.05 else None))
    df = spark.createDataFrame(rows, "g string, v int")
    got = with_previous(df, "v", group_by, rows_per_range=rows_per_range)
    w = Window.partitionBy(*group_by).orderBy(F.col("v").asc_nulls_first())
    expected = df.withColumn("previous_v", F.lag("v").over(w))
    columns = [*group_by, "v", "previous_v"]
    assert sorted(map(str, got.select(columns).collect())) == sorted(map(str, expected.select(columns).collect()))


@pytest.mark.parametrize("group_by", [[], ["g"]])
@pytest.mark.parametrize("rows_per_range", [7, 1000])
def test_numbers_match_a_single_window(spark, group_by, rows_per_range):
    rows = [(random.Random(i).choice(["a", "b", None]), None if i % 19 == 0 else i % 5 * (i % 3)) for i in range(90)]
    df = spark.createDataFrame(rows, "g string, v long")
    got = with_number(df, "v", "n", group_by=group_by, rows_per_range=rows_per_range)
    w = Window.partitionBy(*group_by).orderBy(F.col("v").asc_nulls_first())
    expected = df.withColumn("n", F.row_number().over(w) - 1)
    columns = [*group_by, "v", "n"]
    assert sorted(map(str, got.select(columns).collect())) == sorted(map(str, expected.select(columns).collect()))


def test_column_values_of_missing_table(spark):
    out = reshape.column_values_of_table(spark, "no_such_namespace.no_table", "x", default=["a", "b"])
    assert [r.value for r in out.collect()] == ["a", "b"]
    with pytest.raises(ValueError):
        reshape.column_values_of_table(spark, "no_such_namespace.no_table", "x")
    wh = Warehouse(spark, "values_test")
    wh.replace("t", spark.createDataFrame([("x",), ("x",), ("y",)], "v string"))
    got = reshape.column_values_of_table(spark, "values_test.t", "v", default=["z"])
    assert [tuple(r) for r in got.collect()] == [("x", 2), ("y", 1)]


def test_partitioned_table_prunes_folders(spark):
    wh = Warehouse(spark, "partition_test")
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a")], "n int, k string")
    out = wh.replace("p", df, partition_by=["k"])
    assert sorted(r.n for r in out.where("k = 'a'").collect()) == [1, 3]
    plan = out.where("k = 'a'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(k" in plan


def test_replacing_a_table_switches_its_folder(spark):
    wh = Warehouse(spark, "switch_test")
    first = wh.replace("t", spark.createDataFrame([(1,)], "n int"))
    assert [r.n for r in first.collect()] == [1]
    second = wh.replace("t", spark.createDataFrame([(2,), (3,)], "n int"))
    assert sorted(r.n for r in second.collect()) == [2, 3]
    assert sorted(r.n for r in spark.table("switch_test.t").collect()) == [2, 3]
    changed = wh.replace("t", spark.createDataFrame([("x",)], "s string"))
    assert changed.columns == ["s"]


def test_replaced_versions_stay_on_storage(spark):
    import glob
    import os

    root = run_folder(spark, "keep-test")
    wh = Warehouse(spark, "keep_test", root=root)
    wh.replace("t", spark.createDataFrame([(1,)], "n int"))
    wh.replace("t", spark.createDataFrame([(2,)], "n int"))
    versions = glob.glob(os.path.join(root, "keep_test.db", "t", "v_*"))
    assert len(versions) == 2 and all(os.path.exists(os.path.join(v, "_SUCCESS")) for v in versions)
