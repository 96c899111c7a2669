"""Explicit schemas of the raw, landing and model tables."""

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


# Daily open and close per symbol, as landed from the provider.
RAW_STOCKS = _struct(
    ("Date", TimestampType()),
    ("Open", DoubleType()),
    ("Close", DoubleType()),
    ("symbol", StringType()),
)

# The seven profile fields the warehouse keeps, plus the symbol.
PROFILE_FIELDS = ("shortName", "city", "state", "zip", "country", "industry", "enterpriseValue")

RAW_COMPANIES = _struct(
    ("shortName", StringType()),
    ("city", StringType()),
    ("state", StringType()),
    ("zip", StringType()),
    ("country", StringType()),
    ("industry", StringType()),
    ("enterpriseValue", LongType()),
    ("symbol", StringType()),
)

RAW_LOCALS = _struct(
    ("symbol", StringType()),
    ("lat", DoubleType()),
    ("long", DoubleType()),
)

# Close-only series written by the standalone commodity job.
COMMODITIES = _struct(
    ("Date", TimestampType()),
    ("Close", DoubleType()),
    ("simbolo", StringType()),
)

TICKS = _struct(
    ("tick_id", LongType()),
    ("symbol", StringType()),
    ("ts", TimestampType()),
    ("price", DoubleType()),
    ("volume", LongType()),
    ("venue", StringType()),
    ("received_at", TimestampType()),
)
