"""Checks and generic tests: a passing and a failing input for each, plus empty and all-NULL inputs."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from stockyard.checks import generic as T
from stockyard.checks.suite import (
    GateFailed,
    duplicate_count,
    evaluate,
    failed_rows,
    gate,
    invalid_count,
    min_threshold,
    missing_count,
    schema,
    violations,
)
from stockyard.operators import ordered

UTC = dt.timezone.utc


def outcomes(spark, suite):
    return {(r.table_name, r.check_name, r.column_name): (r.value, r.passed) for r in evaluate(spark, suite).collect()}


def test_suite_outcomes(spark):
    df = spark.createDataFrame(
        [("a", 1.0, 5), ("a", float("nan"), 7), (None, None, 0), ("b", -1.0, None), ("", 2.0, 3)], "k string, x double, n bigint"
    )
    got = outcomes(
        spark,
        [
            (
                "t",
                df,
                [
                    schema({"K": "string", "x": "double", "n": "bigint"}),
                    missing_count("k"),
                    missing_count("x"),
                    duplicate_count("k"),
                    invalid_count("x", -0.5, 1.5),
                    invalid_count("n", 0, 6),
                    failed_rows(F.col("x") < 0),
                    failed_rows("n > 100", name="big"),
                    min_threshold("n"),
                ],
            )
        ],
    )
    assert got[("t", "schema", None)] == (0, True)
    assert got[("t", "missing_count", "k")] == (1, False)
    assert got[("t", "missing_count", "x")] == (1, False)
    assert got[("t", "duplicate_count", "k")] == (1, False)
    assert got[("t", "invalid_count", "x")] == (3, False)
    assert got[("t", "invalid_count", "n")] == (1, False)
    assert got[("t", "failed_rows", None)] == (1, False)
    assert got[("t", "big", None)] == (0, True)
    assert got[("t", "min", "n")] == (0, False)


def test_row_filter_and_thresholds(spark, caplog):
    df = spark.createDataFrame([("a", None), ("a", 1), ("b", None), ("c", 5)], "k string, v int")
    got = outcomes(
        spark,
        [
            (
                "t",
                df,
                [
                    missing_count("v", where="k = 'a'"),
                    duplicate_count("k", where=F.col("v").isNotNull()),
                    failed_rows("v > 0", fail_above=2, warn_above=1),
                    min_threshold("v", where="k <> 'a'"),
                ],
            )
        ],
    )
    assert got[("t", "missing_count", "v")] == (1, False)
    assert got[("t", "duplicate_count", "k")] == (0, True)
    assert got[("t", "failed_rows", None)] == (2, True)
    assert got[("t", "min", "v")] == (5, True)
    outcome = gate(spark, "layer", [("t", df, [failed_rows("v > 0", fail_above=2, warn_above=1)])])
    assert outcome.ok
    assert any("warning level" in rec.getMessage() for rec in caplog.records)


def test_schema_check_counts_absent_and_mistyped(spark):
    df = spark.createDataFrame([(1, "x")], "Date int, symbol string")
    got = outcomes(spark, [("t", df, [schema({"date": "timestamp", "symbol": "string", "Close": "double"})])])
    assert got[("t", "schema", None)] == (2, False)
    exact = outcomes(spark, [("t", df, [schema(["symbol"], exact=True)])])
    assert exact[("t", "schema", None)] == (1, False)


def test_min_threshold_passes_on_empty_and_all_null(spark):
    empty = spark.createDataFrame([], "v bigint")
    nulls = spark.createDataFrame([(None,), (None,)], "v bigint")
    assert outcomes(spark, [("e", empty, [min_threshold("v")])])[("e", "min", "v")] == (None, True)
    assert outcomes(spark, [("n", nulls, [min_threshold("v")])])[("n", "min", "v")] == (None, True)
    assert outcomes(spark, [("n", nulls, [missing_count("v")])])[("n", "missing_count", "v")] == (2, False)


def test_gate_raises_and_reports(spark):
    ok = spark.createDataFrame([(1,), (2,)], "id int")
    bad = spark.createDataFrame([(1,), (1,)], "id int")
    assert gate(spark, "layer", [("ok", ok, [duplicate_count("id")])]).ok
    with pytest.raises(GateFailed) as err:
        gate(spark, "layer", [("bad", bad, [duplicate_count("id")])])
    assert err.value.failures[0]["table_name"] == "bad"
    quiet = gate(spark, "layer", [("bad", bad, [duplicate_count("id")])], raise_on_failure=False)
    assert (quiet.checks, quiet.failed, quiet.ok) == (1, 1, False)


def test_accepted_range(spark):
    df = spark.createDataFrame([(-91.0,), (-90.0,), (90.0,), (float("nan"),), (None,)], "v double")
    assert sorted(str(r.v) for r in T.accepted_range(df, "v", -90, 90).collect()) == ["-91.0", "nan"]
    assert T.accepted_range(df, "v", -90, 90, inclusive=False).count() == 4
    assert T.accepted_range(df, "v", min_value=-100).count() == 0
    assert T.accepted_range(df, "v", max_value=F.lit(100.0)).count() == 1


def test_at_least_one(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("b", 1), (None, None)], "g string, v int")
    assert sorted((r.g or "", r.row_count) for r in T.at_least_one(df, "v", ["g"]).collect()) == [("", 1), ("a", 2)]
    assert T.at_least_one(df, "v").count() == 0
    assert T.at_least_one(df.where("v IS NULL"), "v").count() == 1
    assert T.at_least_one(df.where("false"), "v").count() == 0


def test_cardinality_equality(spark):
    a = spark.createDataFrame([(1,), (1,), (2,), (None,)], "same_name int")
    b = spark.createDataFrame([(1, 0), (1, 0), (2, 0), (3, 0)], "x int, different_name int")
    out = sorted((r.same_name or 0, r.num_rows) for r in T.cardinality_equality(a, "same_name", b, "x").collect())
    assert out == [(0, 1), (3, 1)]
    assert T.cardinality_equality(a, "same_name", a, "same_name").count() == 0


def test_rowcount_comparisons(spark):
    a = spark.createDataFrame([(1,), (1,), (2,), (None,)], "g int")
    b = spark.createDataFrame([(1,), (3,), (None,)], "g int")
    eq = {r.g: (r.count_a, r.count_b, r.diff) for r in T.equal_rowcount(a, b, ["g"]).collect()}
    assert eq == {1: (2, 1, 1), 2: (1, 0, 1), 3: (0, 1, 1), None: (1, 1, 0)}
    fr = {r.g: r.diff for r in T.fewer_rows_than(a, b, ["g"]).collect()}
    assert fr == {1: 1, 2: 1, 3: 0, None: 1}
    total = T.equal_rowcount(a, b).collect()[0]
    assert (total.count_a, total.count_b, total.diff) == (4, 3, 1)
    empty = spark.createDataFrame([], "g int")
    assert T.equal_rowcount(empty, empty).collect()[0].diff == 0


def test_equality(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, None), (3, "z")], "id int, v string")
    b = spark.createDataFrame([(1, "x"), (2, None), (4, "w")], "id int, v string")
    out = sorted(tuple(r) for r in T.equality(a, b, ["id", "v"]).collect())
    assert out == [("a_minus_b", 3, "z"), ("b_minus_a", 4, "w")]
    assert T.equality(a, a).count() == 0


def test_expression_is_true(spark):
    df = spark.createDataFrame([(1.0, 2.0), (-1.0, 2.0), (None, 1.0), (float("nan"), 0.0)], "a double, b double")
    assert T.expression_is_true(df, "a >= 0 AND b >= 0").count() == 1
    assert T.expression_is_true(df, ">= 0", column_name="a").count() == 1
    assert T.expression_is_true(df, F.col("b") > 1).count() == 2


def test_mutually_exclusive_ranges(spark):
    d = dt.date
    rows = [
        (1, "A", d(2024, 1, 1), d(2024, 2, 1)),
        (2, "A", d(2024, 2, 1), d(2024, 3, 1)),
        (3, "A", d(2024, 2, 15), None),
        (4, "B", d(2024, 1, 1), d(2024, 1, 1)),
        (5, "B", None, d(2024, 5, 1)),
        (6, "C", d(2024, 3, 1), d(2024, 2, 1)),
        (7, "D", d(2024, 1, 1), d(2024, 2, 1)),
        (8, "D", d(2024, 3, 1), d(2024, 4, 1)),
    ]
    df = spark.createDataFrame(rows, "id int, k string, lo date, hi date")
    fails = sorted(r.id for r in T.mutually_exclusive_ranges(df, "lo", "hi", ["k"]).collect())
    assert fails == [2, 3, 4, 5, 6]
    zero_ok = sorted(r.id for r in T.mutually_exclusive_ranges(df, "lo", "hi", ["k"], zero_length_range_allowed=True).collect())
    assert 4 not in zero_ok
    no_gaps = sorted(r.id for r in T.mutually_exclusive_ranges(df, "lo", "hi", ["k"], gaps="not_allowed").collect())
    assert 7 in no_gaps and 1 not in no_gaps
    whole = sorted(r.id for r in T.mutually_exclusive_ranges(df.where("k = 'D'"), "lo", "hi").collect())
    assert whole == []


@pytest.mark.parametrize("gaps", ["allowed", "not_allowed", "required"])
def test_ranges_of_a_whole_table_equal_those_of_one_partition(spark, monkeypatch, gaps):
    rng = random.Random(4)
    rows = [(i, 0, rng.choice([None, *range(60)]), rng.choice([None, *range(60)])) for i in range(400)]
    rows += [(i, 0, 30, 31) for i in range(400, 700)]  # one busy place in the order
    df = spark.createDataFrame(rows, "id int, k int, lo int, hi int")
    one = T.mutually_exclusive_ranges(df, "lo", "hi", ["k"], gaps=gaps)
    monkeypatch.setitem(ordered.with_neighbour.__kwdefaults__, "rows_per_range", 50)
    many = T.mutually_exclusive_ranges(df, "lo", "hi", gaps=gaps)
    assert many.select("lo", "hi").exceptAll(one.select("lo", "hi")).count() == 0 and many.count() == one.count()
    assert many.count() > 0


def test_value_tests(spark):
    df = spark.createDataFrame([("a", 200), ("a", 404), ("b", 500), ("b", None), ("c", 200), (None, 200)], "g string, s int")
    assert sorted(r.value_field for r in T.not_accepted_values(df, "s", [404, 500]).collect()) == [404, 500]
    assert T.not_accepted_values(df, "s", [301]).count() == 0
    const = sorted((r.g or "", r.s) for r in T.not_constant(df, "s", ["g"]).collect())
    assert const == [("", 200), ("b", 500), ("c", 200)]
    assert T.not_constant(df, "s").count() == 0
    share = {r.g: r.not_null_share for r in T.not_null_proportion(df, "s", 0.9, group_by=["g"]).collect()}
    assert share == {"b": 0.5}
    assert T.not_null_proportion(df, "s", 0.5, 0.9).count() == 0
    combos = T.unique_combination_of_columns(df.union(df.limit(1)), ["g", "s"]).collect()
    assert [(r.g, r.s, r.n_records) for r in combos] == [("a", 200, 2)]


def test_not_empty_string(spark):
    df = spark.createDataFrame([("",), ("  ",), ("\t",), (None,), ("x",)], "s string")
    assert T.not_empty_string(df, "s").count() == 2
    assert T.not_empty_string(df, "s", trim_whitespace=False).count() == 1


def test_recency(spark):
    as_of = dt.datetime(2025, 1, 1, tzinfo=UTC)
    rows = [
        ("fresh", dt.datetime(2024, 12, 31, 1, tzinfo=UTC)),
        ("stale", dt.datetime(2024, 12, 30, 23, tzinfo=UTC)),
        ("empty", None),
    ]
    df = spark.createDataFrame(rows, "g string, ts timestamp")
    out = sorted(r.g for r in T.recency(df, "ts", "day", 1, as_of=as_of, group_by=["g"]).collect())
    assert out == ["empty", "stale"]
    assert T.recency(df, "ts", "day", 1, as_of=as_of).count() == 0
    assert T.recency(df.where("false"), "ts", "day", 1, as_of=as_of).count() == 0
    assert T.recency(df, "ts", "hour", 23, as_of=as_of, group_by=["g"]).count() == 2
    assert T.recency(df, "ts", "hour", 22, as_of=as_of, group_by=["g"]).count() == 3
    dated = T.recency(df, "ts", "day", 1, as_of=as_of, ignore_time_component=True, group_by=["g"])
    assert sorted(r.g for r in dated.collect()) == ["empty", "stale"]


def test_relationships_where(spark):
    child = spark.createDataFrame([(1, 1), (2, 1), (3, 0), (None, 1), (4, 1)], "id int, keep int")
    parent = spark.createDataFrame([(1, 1), (2, 0), (None, 1)], "pid int, ok int")
    out = T.relationships_where(child, "id", parent, "pid", from_condition="keep = 1", to_condition=F.col("ok") == 1)
    assert sorted(r.id for r in out.collect()) == [2, 4]
    assert T.relationships_where(child, "id", parent, "pid", to_condition="ok = 1", from_condition="id = 1").count() == 0


def test_sequential_values(spark):
    df = spark.createDataFrame([(1, 2), (1, 4), (1, 6), (1, 9), (2, 1), (2, 1), (2, 3)], "g int, v int")
    out = sorted(tuple(r) for r in T.sequential_values(df, "v", 2, group_by=["g"]).collect())
    assert out == [(1, 9, 6), (2, 1, 1)]
    ts = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, h, tzinfo=UTC),) for h in (0, 1, 2, 4)], "t timestamp"
    )
    hourly = T.sequential_values(ts, "t", 1, datepart="hour").collect()
    assert len(hourly) == 1 and hourly[0].t.hour == 4
    whole = spark.range(1, 2001).union(spark.range(2002, 2003))
    gaps = T.sequential_values(whole.withColumnRenamed("id", "n"), "n").collect()
    assert [(r.n, r.previous_n) for r in gaps] == [(2002, 2000)]


def test_generic_tests_inside_a_suite(spark):
    df = spark.createDataFrame([(1, -95.0), (2, 10.0), (3, None)], "id int, lat double")
    got = outcomes(
        spark,
        [
            (
                "locations",
                df,
                [
                    violations("lat_in_range", lambda d: T.accepted_range(d, "lat", -90, 90)),
                    violations("lat_present", lambda d: T.at_least_one(d, "lat")),
                    violations("few_outliers", lambda d: T.accepted_range(d, "lat", -90, 90), fail_above=1),
                ],
            )
        ],
    )
    assert got[("locations", "lat_in_range", None)] == (1, False)
    assert got[("locations", "lat_present", None)] == (0, True)
    assert got[("locations", "few_outliers", None)] == (1, True)
