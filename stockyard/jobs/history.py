"""Jobs: quote flow, request load, care of the archive, and the market over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockyard.jobs.common import load, one
from stockyard.plans import archive_care, market_history, neighbours, quote_flow, request_load
from stockyard.sources.catalog import Warehouse


def quote_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of quoting per symbol, ended by half an hour without a quote."""
    return quote_flow.quote_sessions(one(spark, folder, "ticks"))


def cross_venue_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Each usable quote with the price that prevailed at another venue."""
    return quote_flow.cross_venue_quotes(one(spark, folder, "ticks"))


def active_symbols_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated symbols quoted in the week, month and year up to each day, from stored daily sketches."""
    stored = quote_flow.store_daily_symbols(Warehouse(spark), one(spark, folder, "ticks"))
    return quote_flow.active_symbols(stored, (7, 30, 365))


def request_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """Most provider requests in flight at once and within an hour, per host."""
    return request_load.request_peaks(one(spark, folder, "fetch_log"))


def refetch_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The days that the price archive lacks for listed symbols; stored as a table."""
    bars, periods = load(spark, folder, "bars", "listing_periods")
    return Warehouse(spark).replace("refetch_plan", archive_care.refetch_plan(bars, periods))


def raw_row_accounting(spark: SparkSession, folder: str) -> DataFrame:
    """Which raw rows reach the star schema, and why the others do not; stored as a table."""
    bars, profiles, locations = load(spark, folder, "bars", "profiles", "locations")
    return Warehouse(spark).replace("raw_row_accounting", archive_care.raw_row_accounting(bars, profiles, locations))


def price_falls(spark: SparkSession, folder: str) -> DataFrame:
    """Falls of a tenth or more from a symbol's highest close, with low and recovery."""
    return market_history.price_falls(one(spark, folder, "bars"))


def market_index(spark: SparkSession, folder: str) -> DataFrame:
    """An index of all companies, weighted by the valuations known at the time; stored as a table."""
    bars, ticks, payloads = load(spark, folder, "bars", "ticks", "profile_payloads")
    return Warehouse(spark).replace("market_index", market_history.market_index(bars, ticks, payloads))


def nearest_companies(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other companies of each company, by head office."""
    return neighbours.nearest_companies(one(spark, folder, "locations"))
