"""Jobs: data-quality checks and suites over the landed tables."""

from __future__ import annotations

import logging
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from stockyard.checks import layers
from stockyard.checks.suite import (
    duplicate_count,
    evaluate,
    failed_rows,
    invalid_count,
    min_threshold,
    missing_count,
    schema_mismatches,
)
from stockyard.jobs.common import load, one
from stockyard.plans.warehouse import report_tables, star_tables

log = logging.getLogger(__name__)


def _star(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    bars, profiles, locations = load(spark, folder, "bars", "profiles", "locations")
    return star_tables({"raw_stocks": bars, "raw_companies": profiles, "raw_locals": locations})


def reported(spark: SparkSession, suite) -> DataFrame:
    """The outcomes of ``suite``, with an error logged for every check that failed."""
    outcomes = evaluate(spark, suite)
    rows = outcomes.collect()  # one row per check
    for r in rows:
        if not r.passed:
            log.error("check %s on %s failed with value %s", r.check_name, r.table_name, r.value)
    return spark.createDataFrame(rows, outcomes.schema)


def check_suite_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Schema checks of bars (as raw_stocks) and profiles (as raw_companies)."""
    bars, profiles = load(spark, folder, "bars", "profiles")
    return reported(spark, layers.sources_suite({"raw_stocks": bars, "raw_companies": profiles}))


def check_suite_transform(spark: SparkSession, folder: str) -> DataFrame:
    """The 15 star-schema checks over the dimensions and fact built from the tables."""
    return reported(spark, layers.transform_suite(_star(spark, folder)))


def check_suite_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 7 report checks over the reports built from the tables."""
    return reported(spark, layers.report_suite(report_tables(_star(spark, folder))))


def check_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Which required profile columns are present (names without regard to case); reads no rows."""
    profiles = one(spark, folder, "profiles")
    required = list(layers.RAW_COMPANIES_TYPES)
    absent = {name for name, _, _ in schema_mismatches(profiles, {c: None for c in required})}
    rows = [(c, c not in absent) for c in required]
    schema = StructType([StructField("column_name", StringType()), StructField("present", BooleanType())])
    return spark.createDataFrame(rows, schema)


def check_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Declared against actual type of each profile column; reads no rows."""
    profiles = one(spark, folder, "profiles")
    by_name = {f.name.lower(): f.dataType.simpleString() for f in profiles.schema.fields}
    rows = []
    for name, expected in layers.RAW_COMPANIES_TYPES.items():
        actual = by_name.get(name.lower())
        rows.append((name, expected, actual, actual == expected))
    schema = StructType(
        [
            StructField("column_name", StringType()),
            StructField("expected_type", StringType()),
            StructField("actual_type", StringType()),
            StructField("passed", BooleanType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def check_missing_count(spark: SparkSession, folder: str) -> DataFrame:
    """NULL count of each location column."""
    locations = one(spark, folder, "locations")
    out = evaluate(spark, [("locations", locations, [missing_count(c) for c in ("symbol", "lat", "long")])])
    return out.select("column_name", F.col("value").alias("missing_count"), "passed")


def check_duplicate_count(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated non-NULL symbols in profiles and in locations."""
    profiles, locations = load(spark, folder, "profiles", "locations")
    out = evaluate(
        spark,
        [("profiles", profiles, [duplicate_count("symbol")]), ("locations", locations, [duplicate_count("symbol")])],
    )
    return out.select("table_name", "column_name", F.col("value").alias("duplicate_count"), "passed")


def check_invalid_count(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinates outside -90..90 (lat) and -180..180 (long); NaN is invalid."""
    locations = one(spark, folder, "locations")
    out = evaluate(spark, [("locations", locations, [invalid_count("lat", -90, 90), invalid_count("long", -180, 180)])])
    return out.select("column_name", F.col("value").alias("invalid_count"), "passed")


def check_min_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest valuation in profiles; fails at or below zero."""
    profiles = one(spark, folder, "profiles")
    out = evaluate(spark, [("profiles", profiles, [min_threshold("enterpriseValue")])])
    return out.select(F.col("value").alias("min_value"), "passed")


def check_failed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Bars with a negative close."""
    bars = one(spark, folder, "bars")
    out = evaluate(spark, [("bars", bars, [failed_rows(F.col("Close") < 0)])])
    return out.select(F.col("value").alias("failed_rows"), "passed")


def check_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Six checks over the quote table, evaluated together."""
    ticks = one(spark, folder, "ticks")
    checks = [
        duplicate_count("tick_id"),
        missing_count("symbol"),
        missing_count("ts"),
        missing_count("price"),
        invalid_count("volume", 0, 1_000_000_000),
        failed_rows(F.col("price") <= 0),
    ]
    return reported(spark, [("ticks", ticks, checks)])
