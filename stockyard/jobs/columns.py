"""Jobs: column expressions applied to whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.functions import columns as C
from stockyard.jobs.common import one

# Fixed point (degrees) that the distance report measures from.
DISTANCE_ORIGIN = (40.0, -100.0)


def width_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Each profile with its valuation bucket: 10 buckets over 0 to 1e12."""
    profiles = one(spark, folder, "profiles")
    return profiles.withColumn("bucket", C.width_bucket("enterpriseValue", 0, 1e12, 10))


def haversine_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Each location with its great-circle distance to the fixed origin point, in miles and km."""
    locations = one(spark, folder, "locations")
    lat, lon = DISTANCE_ORIGIN
    return locations.select(
        "symbol",
        "lat",
        "long",
        C.haversine_distance("lat", "long", F.lit(lat), F.lit(lon), "mi").alias("distance_mi"),
        C.haversine_distance("lat", "long", F.lit(lat), F.lit(lon), "km").alias("distance_km"),
    )


def url_host(spark: SparkSession, folder: str) -> DataFrame:
    """Host of each logged request URL."""
    log = one(spark, folder, "fetch_log")
    return log.select("request_id", "url", C.url_host("url").alias("url_host"))


def url_path(spark: SparkSession, folder: str) -> DataFrame:
    """Path of each logged request URL."""
    log = one(spark, folder, "fetch_log")
    return log.select("request_id", "url", C.url_path("url").alias("url_path"))


def url_parameter(spark: SparkSession, folder: str) -> DataFrame:
    """The 'period' parameter of each logged request URL."""
    log = one(spark, folder, "fetch_log")
    return log.select("request_id", "url", C.url_parameter("url", "period").alias("url_parameter"))


def surrogate_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each bar with a hash key of (symbol, Date)."""
    bars = one(spark, folder, "bars")
    return bars.withColumn("row_key", C.surrogate_key(["symbol", "Date"]))


def safe_add(spark: SparkSession, folder: str) -> DataFrame:
    """Bars with open plus close, NULL taken as zero."""
    bars = one(spark, folder, "bars")
    return bars.withColumn("total", C.safe_add("Open", "Close"))


def safe_subtract(spark: SparkSession, folder: str) -> DataFrame:
    """Bars with close minus open, NULL taken as zero."""
    bars = one(spark, folder, "bars")
    return bars.withColumn("change", C.safe_subtract("Close", "Open"))


def safe_divide(spark: SparkSession, folder: str) -> DataFrame:
    """Bars with close over open, NULL when open is zero or missing."""
    bars = one(spark, folder, "bars")
    return bars.withColumn("ratio", C.safe_divide("Close", "Open"))
