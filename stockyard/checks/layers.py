"""The three default suites of the warehouse: sources, transform and report."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.checks.suite import (
    Check,
    duplicate_count,
    failed_rows,
    invalid_count,
    min_threshold,
    missing_count,
    schema,
)

RAW_STOCKS_TYPES = {"Date": "timestamp", "Open": "double", "Close": "double", "symbol": "string"}
RAW_COMPANIES_TYPES = {
    "shortName": "string",
    "city": "string",
    "state": "string",
    "zip": "string",
    "country": "string",
    "industry": "string",
    "enterpriseValue": "bigint",
    "symbol": "string",
}


def sources_suite(t: Mapping[str, DataFrame]) -> list[tuple[str, DataFrame, list[Check]]]:
    """Schema checks of the raw price and company tables (2 checks)."""
    return [
        ("raw_stocks", t["raw_stocks"], [schema(RAW_STOCKS_TYPES)]),
        ("raw_companies", t["raw_companies"], [schema(RAW_COMPANIES_TYPES)]),
    ]


def transform_suite(t: Mapping[str, DataFrame]) -> list[tuple[str, DataFrame, list[Check]]]:
    """Star-schema checks (15): schemas, key uniqueness and completeness,
    weekday from 1 to 7, and no negative prices."""
    return [
        (
            "dim_company",
            t["dim_company"],
            [
                schema(
                    {
                        "company_id": "string",
                        "company_name": "string",
                        "zip": "string",
                        "country": "string",
                        "industry": "string",
                        "valuation": "bigint",
                    }
                ),
                duplicate_count("company_id"),
                missing_count("company_id"),
            ],
        ),
        (
            "dim_datetime",
            t["dim_datetime"],
            [
                schema({"datetime_id": "string", "datetime": "timestamp_ntz"}),
                invalid_count("weekday", 1, 7),
                duplicate_count("datetime_id"),
                missing_count("datetime_id"),
            ],
        ),
        (
            "dim_locals",
            t["dim_locals"],
            [
                schema({"company_id": "string", "lat": "double", "long": "double"}),
                duplicate_count("company_id"),
                missing_count("company_id"),
                missing_count("lat"),
                missing_count("long"),
            ],
        ),
        (
            "fct_stock",
            t["fct_stock"],
            [
                schema({"company_id": "string", "datetime_id": "string", "price": "double"}),
                missing_count("company_id"),
                failed_rows(F.col("price") < 0),
            ],
        ),
    ]


def report_suite(t: Mapping[str, DataFrame]) -> list[tuple[str, DataFrame, list[Check]]]:
    """Report checks (7): completeness of keys and values, positive minimum valuation."""
    return [
        (
            "report_companies_localization",
            t["report_companies_localization"],
            [missing_count("Symbol"), missing_count("Value"), missing_count("latitud"), missing_count("longitud")],
        ),
        ("report_stockprice_per_customer", t["report_stockprice_per_customer"], [missing_count("Date")]),
        ("report_top_companies", t["report_top_companies"], [missing_count("Symbol"), min_threshold("Value")]),
    ]
