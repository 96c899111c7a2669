"""Helpers shared by the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stockyard.session import use_utc
from stockyard.sources.tables import read_table

# As-of instant of the scheduled reports: the end of the 2024 trading year.
AS_OF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def load(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Pin the session to UTC and read the named tables from ``folder``."""
    use_utc(spark)
    return [read_table(spark, folder, n) for n in names]


def one(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return load(spark, folder, name)[0]
