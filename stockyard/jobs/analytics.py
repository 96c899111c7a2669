"""Jobs: market analytics, request-log reports and profile histories."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.jobs.common import load, one
from stockyard.plans import analytics, fetch_log, models, profiles
from stockyard.sources.catalog import Warehouse

# Centre (degrees) and radius (miles) of the proximity report.
RADIUS_CENTRE = (40.0, -100.0)
RADIUS_MILES = 1000.0

# Split point between the two merge batches.
MID_YEAR = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def daily_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Close-to-close return per symbol and bar instant."""
    return analytics.daily_returns(one(spark, folder, "bars"))


def missing_trading_days(spark: SparkSession, folder: str) -> DataFrame:
    """Trading days inside each symbol's own bar range on which it has no bar."""
    return analytics.missing_trading_days(one(spark, folder, "bars"))


def daily_volume_vwap(spark: SparkSession, folder: str) -> DataFrame:
    """Trades, volume and volume-weighted price per symbol and day, re-deliveries dropped."""
    return analytics.daily_volume_vwap(one(spark, folder, "ticks"))


def bar_vs_tick_close(spark: SparkSession, folder: str) -> DataFrame:
    """The provider's daily close next to the last quote of the same symbol and day."""
    bars, ticks = load(spark, folder, "bars", "ticks")
    return analytics.bar_vs_tick_close(bars, ticks)


def approx_symbol_count(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct symbols quoted per venue and UTC day."""
    return analytics.approx_symbol_count(one(spark, folder, "ticks"))


def approx_close_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact count and approximate median and 95th percentile of quote prices per symbol."""
    return analytics.approx_close_quantiles(one(spark, folder, "ticks"))


def valuation_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Company-dimension rows per valuation bucket (10 buckets up to 1e12)."""
    return analytics.valuation_histogram(models.dim_company(one(spark, folder, "profiles")))


def companies_within_radius(spark: SparkSession, folder: str) -> DataFrame:
    """Located companies within 1,000 miles of the proximity-report centre."""
    locations, profs = load(spark, folder, "locations", "profiles")
    report = models.report_companies_localization(models.dim_company(profs), models.dim_locals(locations))
    lat, lon = RADIUS_CENTRE
    return analytics.companies_within_radius(report, lat, lon, RADIUS_MILES)


def fetch_host_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Provider requests per URL host: volume, failures, mean duration."""
    return fetch_log.fetch_host_summary(one(spark, folder, "fetch_log"))


def fetch_outcomes_by_parameter(spark: SparkSession, folder: str) -> DataFrame:
    """Provider requests per requested period and HTTP status."""
    return fetch_log.fetch_outcomes_by_parameter(one(spark, folder, "fetch_log"), "period")


def company_namespace(folder: str) -> str:
    """The namespace that holds the company table of ``folder``."""
    return f"companies_{hashlib.sha256(folder.rstrip('/').encode()).hexdigest()[:16]}"


def merge_profile_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the stored payloads into the company table in two batches: those fetched
    in the first half of 2024, then the rest. Returns the table.

    Each folder of tables has a company table of its own. It keeps every symbol that an
    earlier run merged into it.
    """
    payloads = one(spark, folder, "profile_payloads")
    wh = Warehouse(spark, company_namespace(folder))
    early = F.coalesce(F.col("fetched_at") < F.lit(MID_YEAR), F.lit(True))
    for batch in (payloads.where(early), payloads.where(~early)):
        companies = profiles.merge_profile_updates(wh, batch, "company_profiles")
    return companies


def profile_field_changes(spark: SparkSession, folder: str) -> DataFrame:
    """History of profile field changes between consecutive payloads of each symbol."""
    return profiles.profile_field_changes(one(spark, folder, "profile_payloads"))


def bar_listing_exchange(spark: SparkSession, folder: str) -> DataFrame:
    """Each bar with the exchange its symbol was listed on that day."""
    bars, periods = load(spark, folder, "bars", "listing_periods")
    return analytics.bar_listing_exchange(bars, periods)


def weekly_closes(spark: SparkSession, folder: str) -> DataFrame:
    """First open and last close per symbol and week."""
    return analytics.weekly_closes(one(spark, folder, "bars"))


def symbol_hygiene(spark: SparkSession, folder: str) -> DataFrame:
    """Quote symbols not in canonical form, with the canonical form and counts."""
    return analytics.symbol_hygiene(one(spark, folder, "ticks"))


def fetch_daily_success(spark: SparkSession, folder: str) -> DataFrame:
    """Provider requests per day with the number and share that succeeded."""
    return analytics.fetch_daily_success(one(spark, folder, "fetch_log"))


def tracked_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Profile, location and bar coverage of each tracked instrument."""
    watchlist, bars, profs, locations = load(spark, folder, "watchlist", "bars", "profiles", "locations")
    return analytics.tracked_coverage(watchlist, bars, profs, locations)
