"""The star schema and its reports, as functions of DataFrames.

raw_stocks                              -> dim_datetime
raw_companies                           -> dim_company  -> report_top_companies
raw_locals                              -> dim_locals
raw_stocks + dim_company                -> fct_stock    -> report_stockprice_per_customer
dim_company + dim_locals                -> report_companies_localization
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.functions.columns import time_key

# Report columns of the price matrix: tracked equity symbol and its column
# name, in column order.
TRACKED_EQUITIES = (
    ("ORVL", "ORVALIS"),
    ("BQTX", "BRIQTEX"),
    ("NMBZ", "NIMBRAZ"),
    ("KLOQ", "KALOQ"),
    ("VYNX", "VYNTARA"),
    ("QZLA", "QUAZELLA"),
    ("TRMQ", "TERMAQ"),
    ("PLDZ", "PALUDEN"),
    ("XYVO", "XYVORA"),
    ("HULQ", "HULQUIN"),
    ("GRBZ", "GARBEZ"),
)


def dim_company(raw_companies: DataFrame) -> DataFrame:
    """Company dimension: NULL symbols dropped, renamed, exact repeats kept once.

    Distinctness covers the whole row, so a symbol with two different profiles
    keeps two rows; the transform suite reports that, the model does not hide it.
    """
    return (
        raw_companies.where(F.col("symbol").isNotNull())
        .select(
            F.col("symbol").alias("company_id"),
            F.col("shortName").alias("company_name"),
            "zip",
            "country",
            "industry",
            F.col("enterpriseValue").alias("valuation"),
        )
        .distinct()
    )


def dim_locals(raw_locals: DataFrame) -> DataFrame:
    """Location dimension: NULL symbols dropped, coordinates as doubles, exact repeats kept once."""
    return (
        raw_locals.where(F.col("symbol").isNotNull())
        .select(
            F.col("symbol").alias("company_id"),
            F.col("lat").cast("double").alias("lat"),
            F.col("long").cast("double").alias("long"),
        )
        .distinct()
    )


def dim_datetime(raw_stocks: DataFrame) -> DataFrame:
    """Time dimension: one row per distinct non-NULL bar instant.

    ``datetime_id`` is the UTC text key of ``time_key``; ``datetime`` the UTC
    wall-clock time cut to the second; day, month, year, hour and minute are
    zero-padded UTC parts; ``weekday`` runs from 1 (Sunday) to 7 (Saturday).
    """
    instants = raw_stocks.select("Date").where(F.col("Date").isNotNull()).distinct()
    d = F.col("Date")
    return instants.select(
        time_key(d).alias("datetime_id"),
        F.date_trunc("second", d).cast("timestamp_ntz").alias("datetime"),
        F.date_format(d, "dd").alias("day"),
        F.date_format(d, "MM").alias("month"),
        F.date_format(d, "yyyy").alias("year"),
        F.date_format(d, "HH").alias("hour"),
        F.date_format(d, "mm").alias("minute"),
        F.dayofweek(d).cast("long").alias("weekday"),
    )


def fct_stock(raw_stocks: DataFrame, dim_company_df: DataFrame, dim_datetime_df: DataFrame | None = None) -> DataFrame:
    """Price fact: each bar's close keyed by company and instant.

    Bars join the company dimension on the exact symbol, so a symbol with two
    company rows gives two facts, and unknown symbols drop out. The time
    dimension holds exactly one row for every non-NULL bar instant, so the join
    to it only removes NULL instants; that is done with a filter, which spares
    a shuffle of the fact against a dimension as large as itself. Pass
    ``dim_datetime_df`` to restrict the fact to a different time dimension
    (a semi-join on the key).
    """
    bars = raw_stocks.where(F.col("Date").isNotNull()).select(
        F.col("symbol").alias("company_id"),
        time_key("Date").alias("datetime_id"),
        F.col("Close").alias("price"),
    )
    if dim_datetime_df is not None:
        bars = bars.join(dim_datetime_df.select("datetime_id"), "datetime_id", "left_semi")
    companies = dim_company_df.select("company_id")
    return bars.join(companies, "company_id", "inner").select("company_id", "datetime_id", "price")


def report_top_companies(dim_company_df: DataFrame, *, ordered: bool = True) -> DataFrame:
    """Every company by valuation, highest first (NULL last), then by symbol and name.

    There is no limit. A stored table keeps no order, so the warehouse writes
    it with ``ordered=False`` (no global sort) and readers sort on read.
    """
    out = dim_company_df.select(
        F.col("company_id").alias("Symbol"),
        F.col("company_name").alias("Name"),
        F.col("valuation").alias("Value"),
    )
    return out.orderBy(F.desc_nulls_last("Value"), F.asc("Symbol"), F.asc("Name")) if ordered else out


def report_companies_localization(dim_company_df: DataFrame, dim_locals_df: DataFrame) -> DataFrame:
    """Company name and valuation with coordinates; companies without a location drop out."""
    return dim_company_df.join(dim_locals_df, "company_id", "inner").select(
        F.col("company_id").alias("Symbol"),
        F.col("company_name").alias("Name"),
        F.col("valuation").alias("Value"),
        F.col("lat").alias("latitud"),
        F.col("long").alias("longitud"),
    )


def report_stockprice_per_customer(
    fct: DataFrame, companies: Sequence[tuple[str, str]] = TRACKED_EQUITIES
) -> DataFrame:
    """Wide price matrix: one row per instant, one column per listed company.

    Each column is the largest price of that company at the instant (NaN above
    every number, NULL prices ignored), NULL when it has none. Every instant of
    the fact has a row, even when no listed company has a price there. One
    grouping with conditional maxima: a single shuffle with partial
    aggregation, whatever the number of companies.
    """
    cid, price = F.col("company_id"), F.col("price")
    cols = [F.max(F.when(cid == F.lit(sym), price)).alias(name) for sym, name in companies]
    return fct.groupBy(F.col("datetime_id").alias("Date")).agg(*cols)
