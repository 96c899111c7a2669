"""Reports over the provider request log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.functions.columns import url_host, url_parameter


def fetch_host_summary(fetch_log: DataFrame) -> DataFrame:
    """Requests per URL host: volume, failures (status NULL or not 200) and mean duration.

    The host comes from string cutting (case and port kept); a NULL URL forms
    its own group.
    """
    ok = F.col("status") == F.lit(200)
    return fetch_log.groupBy(url_host("url").alias("url_host")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.coalesce(~ok, F.lit(True))).alias("failed"),
        F.avg("elapsed_ms").alias("mean_elapsed_ms"),
    )


def fetch_outcomes_by_parameter(fetch_log: DataFrame, parameter: str = "period") -> DataFrame:
    """Request counts per requested ``parameter`` value and HTTP status (NULLs are values)."""
    return fetch_log.groupBy(url_parameter("url", parameter).alias(parameter), "status").agg(
        F.count(F.lit(1)).alias("requests")
    )
