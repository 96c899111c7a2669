"""Care of the price archive and the warehouse: what to fetch again, and what became of each raw row."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockyard.plans.models import dim_company
from stockyard.plans.prices import usable_closes


def trading_calendar(bars: DataFrame) -> DataFrame:
    """``day`` and ``number`` (from 0) of every UTC day on which any symbol has a bar. One row per day."""
    days = bars.where("symbol IS NOT NULL AND Date IS NOT NULL").select(F.to_date("Date").alias("day")).distinct()
    return days.withColumn("number", F.row_number().over(Window.orderBy("day")) - 1)


def listed_spans(listing_periods: DataFrame, calendar: DataFrame) -> DataFrame:
    """``symbol`` and the trading days it is listed on, as disjoint spans of day numbers (``first``, ``end`` excluded).

    A period covers the days from ``listed_from`` until before ``listed_to``; without an
    end it is still open, without a start it covers nothing. Its dates become day
    numbers by looking them up in a table of all dates of the calendar.
    """
    start, last = calendar.agg(F.min("day"), F.max("day")).first()
    spark = calendar.sparkSession
    if start is None:
        return spark.createDataFrame([], "symbol string, first bigint, end bigint")
    after = last + dt.timedelta(days=1)
    dates = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(after))).alias("date"))
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    numbered = dates.join(calendar, F.col("date") == F.col("day"), "left").select("date", F.count("day").over(so_far).alias("number"))

    def within(date: Column) -> Column:
        return F.least(F.greatest(date, F.lit(start)), F.lit(after))

    periods = listing_periods.where("symbol IS NOT NULL AND listed_from IS NOT NULL")
    spans = (
        periods.select("symbol", within(F.col("listed_from")).alias("from"), within(F.coalesce("listed_to", F.lit(after))).alias("to"))
        .join(numbered.toDF("from", "first"), "from")
        .join(numbered.toDF("to", "end"), "to")
        .where("first < end")
        .select("symbol", "first", "end")
        .distinct()
    )
    in_order = Window.partitionBy("symbol").orderBy("first", "end")
    covered = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("first") > covered, F.lit(True)).cast("int")
    joined = spans.withColumn("opens", opens).withColumn("span", F.sum("opens").over(in_order))
    return joined.groupBy("symbol", "span").agg(F.min("first").alias("first"), F.max("end").alias("end")).drop("span")


def refetch_plan(bars: DataFrame, listing_periods: DataFrame) -> DataFrame:
    """Runs of trading days on which a listed symbol has no usable close: symbol, first_day, last_day, days.

    Days are numbered over the trading calendar, so weekends and closed days break no
    run. The gaps between a symbol's own days, the last one open, are cut to the spans
    it is listed in; days are never paired with symbols one by one.
    """
    calendar = trading_calendar(bars)
    listed = listed_spans(listing_periods, calendar)
    present = usable_closes(bars, F.to_date("Date")).join(calendar, F.col("Date") == F.col("day")).select("symbol", "number")
    before_all = listed.select("symbol", F.lit(-1).alias("number")).distinct()
    following = F.lead("number").over(Window.partitionBy("symbol").orderBy("number"))
    gaps = (
        present.unionByName(before_all)
        .withColumn("until", following)
        .select("symbol", (F.col("number") + 1).alias("from"), "until")
        .where("until IS NULL OR from < until")
    )
    runs = (
        gaps.join(listed, "symbol")
        .select("symbol", F.greatest("from", "first").alias("from"), F.least("until", "end").alias("until"))
        .where("from < until")
    )
    first = calendar.select(F.col("number").alias("from"), F.col("day").alias("first_day"))
    final = calendar.select((F.col("number") + 1).alias("until"), F.col("day").alias("last_day"))
    return (
        runs.join(first, "from")
        .join(final, "until")
        .select("symbol", "first_day", "last_day", (F.col("until") - F.col("from")).cast("long").alias("days"))
    )


def raw_row_accounting(raw_stocks: DataFrame, raw_companies: DataFrame, raw_locals: DataFrame) -> DataFrame:
    """What became of every raw row: table_name, symbol, outcome and row_count.

    Outcomes, the first that applies: 'date' and 'symbol' (missing), 'repeat' (an equal row
    is kept already; bars have no repeats), 'company' (no company has this symbol), 'kept'.
    Equal rows are counted before anything else, so a row repeated millions of times
    travels as one row per task.
    """
    known = dim_company(raw_companies).select(F.col("company_id").alias("symbol")).distinct().withColumn("known", F.lit(True))
    missing = F.col("symbol").isNull()
    stocks = raw_stocks.groupBy("symbol", F.col("Date").isNull().alias("undated")).agg(F.count("*").alias("n"))
    company = F.when(F.col("known").isNull(), "company").otherwise("kept")
    outcome = F.when(F.col("undated"), "date").when(missing, "symbol").otherwise(company)
    parts = [stocks.join(known, "symbol", "left").select(F.lit("raw_stocks").alias("table_name"), "symbol", outcome.alias("outcome"), "n")]
    for name, raw, ignored, first in (
        ("raw_companies", raw_companies, ["city", "state"], F.lit("kept")),
        ("raw_locals", raw_locals, [], company),
    ):
        equal = raw.groupBy(*[c for c in raw.columns if c not in ignored]).agg(F.count("*").alias("n"))
        split = F.when(missing, F.array(F.struct(F.lit("symbol").alias("outcome"), "n"))).otherwise(
            F.array(F.struct(first.alias("outcome"), F.lit(1).cast("long").alias("n")), F.struct(F.lit("repeat").alias("outcome"), (F.col("n") - 1).alias("n")))
        )
        found = equal.join(known, "symbol", "left").select(F.lit(name).alias("table_name"), "symbol", F.explode(split).alias("o"))
        parts.append(found.select("table_name", "symbol", "o.outcome", "o.n"))
    stacked = parts[0].unionByName(parts[1]).unionByName(parts[2]).where("n > 0")
    return stacked.groupBy("table_name", "symbol", "outcome").agg(F.sum("n").alias("row_count"))
