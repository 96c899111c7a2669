"""The warehouse run: load, gate, build the star, gate, build the reports, gate.

Each layer writes all of its tables before any is published under its name
(see ``stockyard.sources.catalog.Warehouse``). Its row-level checks are
observed during that write; duplicate checks read the stored tables back by
name. A failed gate stops the run: later layers are neither built nor
written, and keep what they held before. Running again on the same input
replaces every table whole, so a run that died midway is repaired by a rerun.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from stockyard.checks.layers import report_suite, sources_suite, transform_suite
from stockyard.checks.suite import GateFailed, SuiteOutcome, fused_metrics, gate
from stockyard.plans import models
from stockyard.sources.catalog import Warehouse

__all__ = ["GateFailed", "Warehouse", "WarehouseRun", "build_from_landing", "build_warehouse", "row_counts", "write_layer"]

log = logging.getLogger(__name__)

LAYERS = ("sources", "transform", "report")
STAR_TABLES = ("dim_company", "dim_locals", "dim_datetime", "fct_stock")
REPORT_TABLES = ("report_top_companies", "report_companies_localization", "report_stockprice_per_customer")

SUMMARY_SCHEMA = StructType(
    [
        StructField("layer", StringType(), True),
        StructField("checks", LongType(), True),
        StructField("failed", LongType(), True),
        StructField("status", StringType(), True),
    ]
)


def load_sources(wh: Warehouse, raw_stocks: DataFrame, raw_companies: DataFrame, raw_locals: DataFrame) -> dict[str, DataFrame]:
    """Replace the three raw tables and return them read by name."""
    return wh.replace_all({"raw_stocks": raw_stocks, "raw_companies": raw_companies, "raw_locals": raw_locals})


def build_star(wh: Warehouse, raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Build and replace the three dimensions and the fact; return them read by name."""
    return wh.replace_all(star_tables(raw))


@dataclass
class WarehouseRun:
    """What a warehouse run did: the outcome of each layer that ran."""

    outcomes: dict[str, SuiteOutcome] = field(default_factory=dict)

    @property
    def ok(self) -> bool:
        return all(o.ok for o in self.outcomes.values())

    def summary_rows(self) -> list[tuple[str, int, int, str]]:
        rows = []
        for layer in LAYERS:
            o = self.outcomes.get(layer)
            if o is None:
                rows.append((layer, 0, 0, "skipped"))
            else:
                rows.append((layer, o.checks, o.failed, "passed" if o.ok else "failed"))
        return rows

    def summary(self, spark: SparkSession) -> DataFrame:
        """One row per layer: layer, checks, failed, status ('passed', 'failed', 'skipped')."""
        return spark.createDataFrame(self.summary_rows(), SUMMARY_SCHEMA)

    def raise_if_failed(self) -> None:
        for o in self.outcomes.values():
            o.raise_if_failed()


def write_layer(
    spark: SparkSession,
    wh: Warehouse,
    layer: str,
    tables: dict[str, DataFrame],
    suite_of: Callable[[dict[str, DataFrame]], list],
    *,
    raise_on_failure: bool = False,
) -> tuple[dict[str, DataFrame], SuiteOutcome]:
    """Write a layer's tables and gate them with ``suite_of``.

    The row-level checks (missing, invalid, failed rows, minimum) are observed
    while each table is written, so the gate reads the stored tables again
    only for duplicate and generic-test checks.
    """
    metrics = {}
    for table, df, checks in suite_of(tables):
        cols = fused_metrics(df, checks)
        if cols:
            metrics[table] = cols
    stored, observed = wh.replace_all_observed(tables, metrics)
    outcome = gate(spark, layer, suite_of(stored), observed=observed, raise_on_failure=raise_on_failure)
    return stored, outcome


def star_tables(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The three dimensions and the fact, as plans over the raw tables."""
    company = models.dim_company(raw["raw_companies"])
    return {
        "dim_company": company,
        "dim_locals": models.dim_locals(raw["raw_locals"]),
        "dim_datetime": models.dim_datetime(raw["raw_stocks"]),
        "fct_stock": models.fct_stock(raw["raw_stocks"], company),
    }


def report_tables(star: dict[str, DataFrame], companies=models.TRACKED_EQUITIES) -> dict[str, DataFrame]:
    """The three reports, as plans over the star tables."""
    return {
        "report_top_companies": models.report_top_companies(star["dim_company"], ordered=False),
        "report_companies_localization": models.report_companies_localization(star["dim_company"], star["dim_locals"]),
        "report_stockprice_per_customer": models.report_stockprice_per_customer(star["fct_stock"], companies),
    }


def build_warehouse(
    spark: SparkSession,
    raw_stocks: DataFrame,
    raw_companies: DataFrame,
    raw_locals: DataFrame,
    *,
    warehouse: Warehouse | None = None,
    companies: Sequence[tuple[str, str]] = models.TRACKED_EQUITIES,
    raise_on_failure: bool = True,
) -> WarehouseRun:
    """Run the three layers in order, each gated by its suite.

    Returns the run record; with ``raise_on_failure`` (the default) a failed
    gate raises ``GateFailed`` after the record is complete, so callers that
    only look at exceptions still stop.
    """
    wh = warehouse or Warehouse(spark)
    run = WarehouseRun()

    raw_in = {"raw_stocks": raw_stocks, "raw_companies": raw_companies, "raw_locals": raw_locals}
    raw, run.outcomes["sources"] = write_layer(spark, wh, "sources", raw_in, sources_suite)
    if run.outcomes["sources"].ok:
        star, run.outcomes["transform"] = write_layer(spark, wh, "transform", star_tables(raw), transform_suite)
        if run.outcomes["transform"].ok:
            _, run.outcomes["report"] = write_layer(spark, wh, "report", report_tables(star, companies), report_suite)

    if not run.ok:
        log.error("warehouse run stopped: %s", run.summary_rows())
        if raise_on_failure:
            run.raise_if_failed()
    return run


def row_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) of each table, repeated rows included.

    The counts are computed as one union of global aggregates, so Spark runs
    them in a single job.
    """
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_from_landing(
    spark: SparkSession,
    paths: dict[str, str],
    *,
    warehouse: Warehouse | None = None,
    companies: Sequence[tuple[str, str]] = models.TRACKED_EQUITIES,
    raise_on_failure: bool = True,
) -> WarehouseRun:
    """The warehouse run over landed CSV files ('prices', 'profiles', 'locations'),
    each read with its explicit schema, malformed rows failing the load."""
    from stockyard.plans.extract import read_landed

    return build_warehouse(
        spark,
        read_landed(spark, paths, "prices"),
        read_landed(spark, paths, "profiles"),
        read_landed(spark, paths, "locations"),
        warehouse=warehouse,
        companies=companies,
        raise_on_failure=raise_on_failure,
    )
