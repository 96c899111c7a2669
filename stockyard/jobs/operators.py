"""Jobs: general table operators over the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.jobs.common import load, one
from stockyard.operators import reshape, unions
from stockyard.plans.analytics import drop_redelivered_ticks


def generate_series(spark: SparkSession, folder: str) -> DataFrame:
    """1 to the largest number of rows a request returned."""
    log = one(spark, folder, "fetch_log")
    n = log.agg(F.max("rows_returned")).first()[0]
    return reshape.generate_series(spark, n)


def date_spine(spark: SparkSession, folder: str) -> DataFrame:
    """Every calendar day from the first bar day up to, not including, the last."""
    bars = one(spark, folder, "bars")
    lo, hi = bars.agg(F.min(F.to_date("Date")), F.max(F.to_date("Date"))).first()
    if lo is None:
        raise ValueError("date_spine: bars hold no dated row")
    return reshape.date_spine(spark, "day", lo, hi)


def select_except(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles without city and state, columns prefixed with 'raw_'."""
    return reshape.select_except(one(spark, folder, "profiles"), ["CITY", "State"], prefix="raw_")


def blank_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles with empty strings turned into NULL in every text column."""
    return reshape.blank_to_null(one(spark, folder, "profiles"))


def pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per symbol, one column per HTTP status."""
    log = one(spark, folder, "fetch_log")
    return reshape.pivot(log, ["symbol"], "status", [200, 404, 429, 500], agg="sum", prefix="status_")


def unpivot(spark: SparkSession, folder: str) -> DataFrame:
    """Profile fields as (symbol, field_name, value) rows."""
    profiles = one(spark, folder, "profiles")
    return reshape.unpivot(profiles, exclude=["symbol"], remove=["shortName"])


def column_values(spark: SparkSession, folder: str) -> DataFrame:
    """Venues by number of quotes, most frequent first."""
    return reshape.column_values(one(spark, folder, "ticks"), "venue")


def deduplicate(spark: SparkSession, folder: str) -> DataFrame:
    """Quotes without re-deliveries: the earliest arrival of each observation."""
    return drop_redelivered_ticks(one(spark, folder, "ticks"))


def union_relations(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles and locations stacked by column name, tagged with their table."""
    profiles, locations = load(spark, folder, "profiles", "locations")
    return unions.union_relations([("profiles", profiles), ("locations", locations)], source_column_name="source_relation")
