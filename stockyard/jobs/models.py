"""Jobs: the star schema, the reports and the warehouse runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockyard.checks import layers
from stockyard.jobs.common import AS_OF, load, one
from stockyard.plans import models
from stockyard.plans import warehouse as W
from stockyard.sources import market
from stockyard.sources.catalog import Warehouse


def dim_company(spark: SparkSession, folder: str) -> DataFrame:
    """Company dimension from the profiles."""
    return models.dim_company(one(spark, folder, "profiles"))


def dim_locals(spark: SparkSession, folder: str) -> DataFrame:
    """Location dimension from the head-office coordinates."""
    return models.dim_locals(one(spark, folder, "locations"))


def dim_datetime(spark: SparkSession, folder: str) -> DataFrame:
    """Time dimension: one row per distinct bar instant."""
    return models.dim_datetime(one(spark, folder, "bars"))


def fct_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Price fact: each bar's close keyed by company and instant."""
    bars, profiles = load(spark, folder, "bars", "profiles")
    return models.fct_stock(bars, models.dim_company(profiles))


def report_top_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Every company by valuation, highest first."""
    return models.report_top_companies(models.dim_company(one(spark, folder, "profiles")))


def report_companies_localization(spark: SparkSession, folder: str) -> DataFrame:
    """Company name and valuation with coordinates."""
    profiles, locations = load(spark, folder, "profiles", "locations")
    return models.report_companies_localization(models.dim_company(profiles), models.dim_locals(locations))


def report_stockprice_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Wide price matrix of the tracked equities, one row per instant."""
    bars, profiles = load(spark, folder, "bars", "profiles")
    fct = models.fct_stock(bars, models.dim_company(profiles))
    return models.report_stockprice_per_customer(fct, models.TRACKED_EQUITIES)


def tracked_daily_closes(spark: SparkSession, folder: str) -> DataFrame:
    """What each tracked equity closed at, day by day through 2024.

    Daily bars come from the quotes, then the company dimension, the price
    fact and the price matrix, as the warehouse builds them.
    """
    ticks, profiles = load(spark, folder, "ticks", "profiles")
    symbols = spark.createDataFrame([(s,) for s, _ in models.TRACKED_EQUITIES], "symbol string")
    bars = market.price_bars(ticks, symbols, as_of=AS_OF, period="1y", interval="1d")
    fct = models.fct_stock(bars, models.dim_company(profiles))
    return models.report_stockprice_per_customer(fct, models.TRACKED_EQUITIES)


def build_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the four star tables from the landed tables, then run the transform checks.

    Returns (table_name, row_count). A failing check is logged and reported by
    the suite; the tables stay written.
    """
    bars, profiles, locations = load(spark, folder, "bars", "profiles", "locations")
    raw = {"raw_stocks": bars, "raw_companies": profiles, "raw_locals": locations}
    star, _ = W.write_layer(spark, Warehouse(spark), "transform", W.star_tables(raw), layers.transform_suite)
    return W.row_counts(spark, star)


def build_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Build the star in memory, store the three reports, then run the report checks."""
    bars, profiles, locations = load(spark, folder, "bars", "profiles", "locations")
    star = W.star_tables({"raw_stocks": bars, "raw_companies": profiles, "raw_locals": locations})
    reports, _ = W.write_layer(spark, Warehouse(spark), "report", W.report_tables(star), layers.report_suite)
    return W.row_counts(spark, reports)


def build_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Whole warehouse run over bars, profiles and locations; one summary row per layer."""
    bars, profiles, locations = load(spark, folder, "bars", "profiles", "locations")
    run = W.build_warehouse(spark, bars, profiles, locations, raise_on_failure=False)
    return run.summary(spark)


