"""Jobs: generic tests over the landed tables; each returns its violations."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.checks import generic as T
from stockyard.jobs.common import AS_OF, load, one
from stockyard.sources.market import parsed_payloads

log = logging.getLogger(__name__)


def accepted_range(spark: SparkSession, folder: str) -> DataFrame:
    """Locations whose latitude lies outside -90..90."""
    return T.accepted_range(one(spark, folder, "locations"), "lat", -90, 90)


def at_least_one(spark: SparkSession, folder: str) -> DataFrame:
    """Symbols whose requests never returned a row count."""
    return T.at_least_one(one(spark, folder, "fetch_log"), "rows_returned", ["symbol"])


def cardinality_equality(spark: SparkSession, folder: str) -> DataFrame:
    """Symbols whose number of profiles and of locations differ, from both sides."""
    profiles, locations = load(spark, folder, "profiles", "locations")
    return T.cardinality_equality(profiles, "symbol", locations, "symbol")


def equal_rowcount(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of profiles and locations per symbol, with their difference."""
    profiles, locations = load(spark, folder, "profiles", "locations")
    return T.equal_rowcount(profiles, locations, ["symbol"])


def equality(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles against the fetched payloads, as sets of (symbol, name, country)."""
    profiles, payloads = load(spark, folder, "profiles", "profile_payloads")
    fetched = parsed_payloads(payloads).select("symbol", "shortName", "country")
    return T.equality(profiles, fetched, ["symbol", "shortName", "country"])


def expression_is_true(spark: SparkSession, folder: str) -> DataFrame:
    """Bars whose open or close is negative."""
    return T.expression_is_true(one(spark, folder, "bars"), "Open >= 0 AND Close >= 0")


def fewer_rows_than(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol, how far locations outnumber profiles (1 when equal)."""
    locations, profiles = load(spark, folder, "locations", "profiles")
    return T.fewer_rows_than(locations, profiles, ["symbol"])


def mutually_exclusive_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Listing periods that are malformed or overlap the next period of their symbol."""
    periods = one(spark, folder, "listing_periods")
    return T.mutually_exclusive_ranges(periods, "listed_from", "listed_to", ["symbol"], gaps="allowed")


def not_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """HTTP statuses 404 and 500 that occur in the request log."""
    return T.not_accepted_values(one(spark, folder, "fetch_log"), "status", [404, 500])


def not_constant(spark: SparkSession, folder: str) -> DataFrame:
    """Symbols quoted on a single venue only."""
    return T.not_constant(one(spark, folder, "ticks"), "venue", ["symbol"])


def not_empty_string(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles whose state is empty after trimming spaces."""
    return T.not_empty_string(one(spark, folder, "profiles"), "state")


def not_null_proportion(spark: SparkSession, folder: str) -> DataFrame:
    """Symbols whose requests lack a status more often than one in two hundred."""
    return T.not_null_proportion(one(spark, folder, "fetch_log"), "status", 0.995, 1.0, ["symbol"])


def recency(spark: SparkSession, folder: str) -> DataFrame:
    """Symbols with no quote in the last day before the end of 2024."""
    return T.recency(one(spark, folder, "ticks"), "ts", "day", 1, as_of=AS_OF, group_by=["symbol"])


def relationships_where(spark: SparkSession, folder: str) -> DataFrame:
    """Closed bars whose symbol has no profile with a positive valuation."""
    bars, profiles = load(spark, folder, "bars", "profiles")
    return T.relationships_where(
        bars, "symbol", profiles, "symbol", from_condition=F.col("Close").isNotNull(), to_condition=F.col("enterpriseValue") > 0
    )


def sequential_values(spark: SparkSession, folder: str) -> DataFrame:
    """Tick ids that do not follow the previous id by one, over the whole table."""
    return T.sequential_values(one(spark, folder, "ticks"), "tick_id", 1)


def unique_combination_of_columns(spark: SparkSession, folder: str) -> DataFrame:
    """(symbol, Date) pairs that occur in more than one bar row."""
    return T.unique_combination_of_columns(one(spark, folder, "bars"), ["symbol", "Date"])


def generic_test_suite(spark: SparkSession, folder: str) -> DataFrame:
    """All tests above and two more, each with its score; an error is logged for every test that fails."""
    tests = (
        accepted_range, at_least_one, cardinality_equality, equal_rowcount, equality, expression_is_true,
        fewer_rows_than, mutually_exclusive_ranges, not_accepted_values, not_constant, not_empty_string,
        not_null_proportion, recency, relationships_where, sequential_values, unique_combination_of_columns,
    )
    found = {test.__name__: test(spark, folder) for test in tests}
    profiles, ticks = load(spark, folder, "profiles", "ticks")
    found["equal_rowcount_self"] = T.equal_rowcount(profiles, profiles, ["symbol"])
    found["recency_quarter"] = T.recency(ticks, "ts", "quarter", 1, as_of=AS_OF, group_by=["symbol"])
    scores = [df.agg(T.score(df).alias("score")).select(F.lit(name).alias("test"), "score") for name, df in found.items()]
    outcomes = reduce(DataFrame.unionByName, scores).withColumn("passed", F.col("score") == 0)
    rows = outcomes.collect()  # one row per test
    for r in rows:
        if not r.passed:
            log.error("test %s failed with score %s", r.test, r.score)
    return spark.createDataFrame(rows, outcomes.schema)
