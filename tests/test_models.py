"""The star schema, the reports and the warehouse run on small made-up tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stockyard.checks.suite import GateFailed
from stockyard.plans import models
from stockyard.plans import warehouse as W
from stockyard.schemas import RAW_COMPANIES, RAW_LOCALS, RAW_STOCKS
from stockyard.session import run_folder
from stockyard.sources.catalog import Warehouse

UTC = dt.timezone.utc
EDT = dt.timezone(dt.timedelta(hours=-4))
MAPPING = [("AAA", "ALPHA"), ("BBB", "BETA")]


@pytest.fixture()
def raw(spark):
    # Companies, prices and coordinates made up for the test.
    stocks = spark.createDataFrame(
        [
            (dt.datetime(2024, 6, 3, 0, 0, tzinfo=EDT), 10.0, 11.0, "AAA"),
            (dt.datetime(2024, 6, 3, 0, 0, tzinfo=EDT), 10.0, 12.5, "AAA"),
            (dt.datetime(2024, 6, 3, 0, 0, tzinfo=EDT), 20.0, None, "BBB"),
            (dt.datetime(2024, 6, 1, 4, 0, 0, 250000, tzinfo=UTC), 1.0, -1.0, "AAA"),
            (dt.datetime(2024, 6, 4, 4, 0, tzinfo=UTC), 5.0, 0.0, "ZZZ"),
            (None, 1.0, 1.0, "AAA"),
        ],
        RAW_STOCKS,
    )
    companies = spark.createDataFrame(
        [
            ("Alpha, Inc.", "City", "", "01234", "United States", "Software", 3_500_000_000_000, "AAA"),
            ("Alpha, Inc.", "City", "", "01234", "United States", "Software", 3_500_000_000_000, "AAA"),
            ("Beta  AG ", None, None, "K1Q 2Z3", "germany", "Banks—Regional", 5, "BBB"),
            ("Beta  AG ", None, None, "K1Q 2Z3", "germany", "Banks—Regional", 7, "BBB"),
            ("Nobody", None, None, None, None, None, 1, None),
            ("Céline SA", None, None, "12345-6789", "France", "Retail", None, "CCC"),
        ],
        RAW_COMPANIES,
    )
    locals_ = spark.createDataFrame(
        [("AAA", 40.0, -100.0), ("AAA", 40.0, -100.0), ("BBB", 50.0, 8.0), ("BBB", 51.0, 8.0), (None, 1.0, 1.0)], RAW_LOCALS
    )
    return stocks, companies, locals_


def test_dimensions(spark, raw):
    stocks, companies, locals_ = raw
    dc = models.dim_company(companies)
    assert dc.count() == 4
    assert sorted(r.company_id for r in dc.collect()) == ["AAA", "BBB", "BBB", "CCC"]
    dl = models.dim_locals(locals_)
    assert sorted((r.company_id, r.lat) for r in dl.collect()) == [("AAA", 40.0), ("BBB", 50.0), ("BBB", 51.0)]
    dd = {r.datetime_id: r for r in models.dim_datetime(stocks).collect()}
    assert sorted(dd) == ["2024-06-01 04:00:00.25+00", "2024-06-03 04:00:00+00", "2024-06-04 04:00:00+00"]
    d = dd["2024-06-03 04:00:00+00"]
    assert (d.day, d.month, d.year, d.hour, d.minute, d.weekday) == ("03", "06", "2024", "04", "00", 2)
    assert d.datetime == dt.datetime(2024, 6, 3, 4, 0)
    sat = dd["2024-06-01 04:00:00.25+00"]
    assert sat.weekday == 7 and sat.datetime == dt.datetime(2024, 6, 1, 4, 0)


def test_fact_and_reports(spark, raw):
    stocks, companies, locals_ = raw
    dc = models.dim_company(companies)
    fct = models.fct_stock(stocks, dc)
    facts = sorted((r.company_id, r.datetime_id, r.price) for r in fct.collect() if r.price is not None)
    assert ("AAA", "2024-06-03 04:00:00+00", 12.5) in facts and ("AAA", "2024-06-01 04:00:00.25+00", -1.0) in facts
    assert fct.where("company_id = 'BBB'").count() == 2
    assert fct.where("company_id = 'ZZZ'").count() == 0
    with_dim = models.fct_stock(stocks, dc, models.dim_datetime(stocks))
    assert with_dim.count() == fct.count()

    matrix = {r.Date: (r.ALPHA, r.BETA) for r in models.report_stockprice_per_customer(fct, MAPPING).collect()}
    assert matrix["2024-06-03 04:00:00+00"] == (12.5, None)
    assert models.report_stockprice_per_customer(fct, [("CCC", "GAMMA")]).where("GAMMA IS NULL").count() == 2

    top = models.report_top_companies(dc).collect()
    assert [r.Symbol for r in top] == ["AAA", "BBB", "BBB", "CCC"]
    assert [r.Value for r in top] == [3_500_000_000_000, 7, 5, None]
    loc = models.report_companies_localization(dc, models.dim_locals(locals_))
    assert loc.count() == 5 and loc.where("Symbol = 'CCC'").count() == 0


def test_price_matrix_nan_is_largest(spark):
    fct = spark.createDataFrame(
        [("AAA", "k", 1.0), ("AAA", "k", float("nan")), ("BBB", "k", None), ("ZZZ", "j", 3.0)], "company_id string, datetime_id string, price double"
    )
    rows = {r.Date: r for r in models.report_stockprice_per_customer(fct, MAPPING).collect()}
    assert str(rows["k"].ALPHA) == "nan" and rows["k"].BETA is None
    assert rows["j"].ALPHA is None and rows["j"].BETA is None


def _warehouse(spark):
    return Warehouse(spark, "wh_test", root=run_folder(spark, "wh-test"))


def test_warehouse_run_stops_at_a_failed_gate(spark, raw):
    stocks, companies, locals_ = raw
    wh = _warehouse(spark)
    with pytest.raises(GateFailed):
        W.build_warehouse(spark, stocks, companies, locals_, warehouse=wh, companies=MAPPING)
    run = W.build_warehouse(spark, stocks, companies, locals_, warehouse=wh, companies=MAPPING, raise_on_failure=False)
    assert run.summary_rows() == [("sources", 2, 0, "passed"), ("transform", 15, 3, "failed"), ("report", 0, 0, "skipped")]
    assert wh.exists("fct_stock") and not wh.exists("report_top_companies")


def test_warehouse_run_passes_on_clean_input_and_repeats(spark, raw):
    stocks, companies, locals_ = raw
    clean_companies = companies.where("symbol IS NOT NULL AND enterpriseValue IS NOT NULL").dropDuplicates(["symbol"])
    clean_locals = locals_.where("symbol IS NOT NULL").dropDuplicates(["symbol"])
    clean_stocks = stocks.where("Close IS NULL OR Close >= 0")
    wh = _warehouse(spark)
    first = W.build_warehouse(spark, clean_stocks, clean_companies, clean_locals, warehouse=wh, companies=MAPPING)
    assert first.summary_rows() == [("sources", 2, 0, "passed"), ("transform", 15, 0, "passed"), ("report", 7, 0, "passed")]
    snapshot = {t: sorted(map(str, wh.table(t).collect())) for t in (*W.STAR_TABLES, *W.REPORT_TABLES)}
    second = W.build_warehouse(spark, clean_stocks, clean_companies, clean_locals, warehouse=wh, companies=MAPPING)
    assert second.summary_rows() == first.summary_rows()
    assert snapshot == {t: sorted(map(str, wh.table(t).collect())) for t in snapshot}


def test_failed_gate_leaves_reports_untouched(spark, raw):
    stocks, companies, locals_ = raw
    clean_companies = companies.where("symbol IS NOT NULL AND enterpriseValue IS NOT NULL").dropDuplicates(["symbol"])
    clean_locals = locals_.where("symbol IS NOT NULL").dropDuplicates(["symbol"])
    wh = _warehouse(spark)
    W.build_warehouse(spark, stocks.where("Close IS NULL OR Close >= 0"), clean_companies, clean_locals, warehouse=wh, companies=MAPPING)
    before = sorted(map(str, wh.table("report_top_companies").collect()))
    run = W.build_warehouse(spark, stocks, clean_companies, clean_locals, warehouse=wh, companies=MAPPING, raise_on_failure=False)
    assert run.summary_rows()[1][3] == "failed"
    assert sorted(map(str, wh.table("report_top_companies").collect())) == before


def test_interrupted_write_keeps_previous_version(spark, raw):
    stocks, companies, locals_ = raw
    wh = _warehouse(spark)
    wh.replace("t", companies)
    dying = companies.withColumn("shortName", F.raise_error(F.lit("made-up failure for the test")))
    with pytest.raises(Exception):
        wh.replace_all({"u": companies, "t": dying})
    assert wh.table("t").count() == companies.count()
    assert not wh.exists("u")



def test_observed_checks_equal_a_fresh_scan(spark, raw):
    from stockyard.checks import layers
    from stockyard.checks.suite import evaluate

    stocks, companies, locals_ = raw
    wh = _warehouse(spark)
    raw_tables = {"raw_stocks": stocks, "raw_companies": companies, "raw_locals": locals_}
    star, outcome = W.write_layer(spark, wh, "transform", W.star_tables(raw_tables), layers.transform_suite)
    fresh = evaluate(spark, layers.transform_suite(star)).collect()
    assert sorted(map(tuple, outcome.rows)) == sorted(map(tuple, fresh))
    empty = {name: df.limit(0) for name, df in W.star_tables(raw_tables).items()}
    _, none = W.write_layer(spark, wh, "transform", empty, layers.transform_suite)
    assert none.checks == 15 and none.failed == 0
