"""Data-quality checks evaluated as Spark aggregates, and the gate that stops a run.

A suite is a list of (table name, DataFrame, checks). Schema checks read only
``df.schema``. All row-count checks of one table are fused into a single
aggregate, so the table is scanned once for them; each duplicate check is one
grouping on its column. The outcomes form one small table
``(table_name, check_name, column_name, value, passed)``, which is the only
thing that reaches the driver.
"""

from __future__ import annotations

import math
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from stockyard.checks.generic import score

log = logging.getLogger(__name__)

RESULT_SCHEMA = StructType(
    [
        StructField("table_name", StringType(), True),
        StructField("check_name", StringType(), True),
        StructField("column_name", StringType(), True),
        StructField("value", LongType(), True),
        StructField("passed", BooleanType(), True),
    ]
)


@dataclass(frozen=True)
class Check:
    """One check. Build it with the functions below rather than directly."""

    kind: str
    column: str | None = None
    params: Mapping = field(default_factory=dict)

    @property
    def name(self) -> str:
        return self.params.get("name") or self.kind


def schema(required: Mapping[str, str] | Sequence[str], *, exact: bool = False) -> Check:
    """Fails when a required column is absent (names compared without regard to
    case) or, when a type is given, has another type. With ``exact``, columns
    not required also count as failures."""
    req = dict(required) if isinstance(required, Mapping) else {c: None for c in required}
    return Check("schema", None, {"required": req, "exact": exact})


def _limits(where, fail_above, warn_above) -> dict:
    return {"where": where, "fail_above": fail_above, "warn_above": warn_above}


def missing_count(column: str, *, where=None, fail_above: int = 0, warn_above: int | None = None) -> Check:
    """Counts NULLs; NaN and empty strings are not missing.

    Every count check takes ``where`` (a Column or SQL text) to count only some
    rows, fails when the count is above ``fail_above`` (default 0) and logs a
    warning when it is above ``warn_above``.
    """
    return Check("missing_count", column, _limits(where, fail_above, warn_above))


def duplicate_count(column: str, *, where=None, fail_above: int = 0, warn_above: int | None = None) -> Check:
    """Counts distinct non-NULL values that occur in two or more rows."""
    return Check("duplicate_count", column, _limits(where, fail_above, warn_above))


def invalid_count(
    column: str, valid_min=None, valid_max=None, *, where=None, fail_above: int = 0, warn_above: int | None = None
) -> Check:
    """Counts non-NULL values outside the inclusive bounds; NaN is invalid."""
    return Check("invalid_count", column, {"min": valid_min, "max": valid_max, **_limits(where, fail_above, warn_above)})


def failed_rows(
    predicate: Column | str, name: str = "failed_rows", *, where=None, fail_above: int = 0, warn_above: int | None = None
) -> Check:
    """Counts rows for which ``predicate`` (a Column or SQL text) is true."""
    return Check("failed_rows", None, {"predicate": predicate, "name": name, **_limits(where, fail_above, warn_above)})


def min_threshold(column: str, *, fail_at_or_below: float = 0, where=None) -> Check:
    """Fails when the smallest non-NULL value is at or below the threshold.

    An empty or all-NULL column passes.
    """
    return Check("min", column, {"threshold": fail_at_or_below, "where": where})


def violations(name: str, test: Callable[[DataFrame], DataFrame], *, fail_above: int = 0, warn_above: int | None = None) -> Check:
    """Any generic test as a check: the value is the score of what ``test(df)``
    returns (see ``stockyard.checks.generic.score``), failing above ``fail_above``.

    Example: ``violations("accepted_range", lambda d: generic.accepted_range(d, "lat", -90, 90))``.
    """
    return Check("violations", None, {"name": name, "test": test, "fail_above": fail_above, "warn_above": warn_above})


def _row_filter(c: Check) -> Column:
    w = c.params.get("where")
    if w is None:
        return F.lit(True)
    return F.coalesce(F.expr(w) if isinstance(w, str) else w, F.lit(False))


# --- evaluation -----------------------------------------------------------


def _find(df: DataFrame, name: str):
    for f in df.schema.fields:
        if f.name.lower() == name.lower():
            return f
    return None


def schema_mismatches(df: DataFrame, required: Mapping[str, str | None], exact: bool = False) -> list[tuple[str, str | None, str | None]]:
    """(column, expected type, actual type) for each absent or mistyped column."""
    out = []
    for name, expected in required.items():
        f = _find(df, name)
        actual = f.dataType.simpleString() if f is not None else None
        if f is None or (expected is not None and actual != expected):
            out.append((name, expected, actual))
    if exact:
        wanted = {n.lower() for n in required}
        out += [(f.name, None, f.dataType.simpleString()) for f in df.schema.fields if f.name.lower() not in wanted]
    return out


SCAN_KINDS = ("missing_count", "invalid_count", "failed_rows", "min")


def fused_metrics(df: DataFrame, checks: Sequence[Check]) -> list[Column]:
    """One aggregate column per row-level check, named m0, m1, ... in order.

    They can be computed by ``df.agg`` or observed while ``df`` is written
    (``DataFrame.observe``), so a table is never read again only to check it.
    """
    scan = [c for c in checks if c.kind in SCAN_KINDS]
    float_cols = {f.name.lower() for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}
    metrics = []
    for i, c in enumerate(scan):
        alias = f"m{i}"
        keep = _row_filter(c)
        if c.kind == "missing_count":
            metrics.append(F.count_if(keep & F.col(c.column).isNull()).alias(alias))
        elif c.kind == "invalid_count":
            col = F.col(c.column)
            bad = F.isnan(col) if c.column.lower() in float_cols else F.lit(False)
            if c.params.get("min") is not None:
                bad = bad | (col < F.lit(c.params["min"]))
            if c.params.get("max") is not None:
                bad = bad | (col > F.lit(c.params["max"]))
            metrics.append(F.count_if(keep & col.isNotNull() & bad).alias(alias))
        elif c.kind == "failed_rows":
            pred = c.params["predicate"]
            pred = F.expr(pred) if isinstance(pred, str) else pred
            metrics.append(F.count_if(keep & F.coalesce(pred, F.lit(False))).alias(alias))
        else:
            col = F.col(c.column)
            known = ~F.isnan(col) if c.column.lower() in float_cols else F.lit(True)
            metrics.append(F.min(F.when(keep & known, col)).alias(alias))
    return metrics


def _passes(c: Check, value) -> bool:
    if c.kind == "min":
        return value is None or value > c.params["threshold"]
    return value is not None and value <= c.params.get("fail_above", 0)


def outcomes_from_metrics(table: str, checks: Sequence[Check], values: Mapping[str, object]) -> list[tuple]:
    """Outcome rows of the row-level checks from metric values m0, m1, ..."""
    scan = [c for c in checks if c.kind in SCAN_KINDS]
    rows = []
    for i, c in enumerate(scan):
        v = values.get(f"m{i}")
        passed = _passes(c, v)
        rows.append((table, c.name, c.column, None if v is None or math.isinf(v) else math.floor(v), passed))
    return rows


def _scan_checks(table: str, df: DataFrame, checks: Sequence[Check]) -> DataFrame | None:
    """All row-level checks of one table in a single aggregate, then one row per check."""
    scan = [c for c in checks if c.kind in SCAN_KINDS]
    if not scan:
        return None
    entries = []
    for i, c in enumerate(scan):
        v = F.col(f"m{i}")
        if c.kind == "min":
            passed = F.coalesce(v > F.lit(c.params["threshold"]), F.lit(True))
        else:
            passed = v <= F.lit(c.params.get("fail_above", 0))
        entries.append(
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(c.name).alias("check_name"),
                F.lit(c.column).cast("string").alias("column_name"),
                v.try_cast("bigint").alias("value"),
                passed.alias("passed"),
            )
        )
    return df.agg(*fused_metrics(df, checks)).select(F.inline(F.array(*entries)))


def _duplicate_check(table: str, df: DataFrame, c: Check) -> DataFrame:
    col = F.col(c.column)
    dup = (
        df.where(_row_filter(c))
        .select(col.alias("v"))
        .where(F.col("v").isNotNull())
        .groupBy("v")
        .count()
        .where(F.col("count") > 1)
    )
    n = dup.agg(F.count(F.lit(1)).alias("value"))
    return n.select(
        F.lit(table).alias("table_name"),
        F.lit(c.name).alias("check_name"),
        F.lit(c.column).alias("column_name"),
        F.col("value").cast("bigint").alias("value"),
        (F.col("value") <= F.lit(c.params.get("fail_above", 0))).alias("passed"),
    )


def _violation_check(table: str, df: DataFrame, c: Check) -> DataFrame:
    found = c.params["test"](df)
    n = found.agg(score(found).alias("value"))
    return n.select(
        F.lit(table).alias("table_name"),
        F.lit(c.name).alias("check_name"),
        F.lit(None).cast("string").alias("column_name"),
        F.col("value").cast("bigint").alias("value"),
        (F.col("value") <= F.lit(c.params.get("fail_above", 0))).alias("passed"),
    )


def evaluate(
    spark: SparkSession,
    suite: Sequence[tuple[str, DataFrame, Sequence[Check]]],
    observed: Mapping[str, Mapping[str, object]] | None = None,
) -> DataFrame:
    """Outcome table of every check in ``suite``.

    Nothing runs until the result is used; then each table is scanned once for
    its row-level checks and once per duplicate or generic-test check. For a
    table named in ``observed`` (metric values from ``fused_metrics`` observed
    while it was written) the row-level checks take those values instead of a
    new scan.
    """
    observed = observed or {}
    parts: list[DataFrame] = []
    static_rows = []
    for table, df, checks in suite:
        for c in checks:
            if c.kind == "schema":
                bad = schema_mismatches(df, c.params["required"], c.params["exact"])
                static_rows.append((table, c.name, None, len(bad), not bad))
        if table in observed:
            static_rows += outcomes_from_metrics(table, checks, observed[table])
        else:
            scan = _scan_checks(table, df, checks)
            if scan is not None:
                parts.append(scan)
        parts += [_duplicate_check(table, df, c) for c in checks if c.kind == "duplicate_count"]
        parts += [_violation_check(table, df, c) for c in checks if c.kind == "violations"]
    unknown = {c.kind for _, _, cs in suite for c in cs} - {
        "schema", "missing_count", "invalid_count", "failed_rows", "min", "duplicate_count", "violations"
    }
    if unknown:
        raise ValueError(f"unknown check kinds: {sorted(unknown)}")
    out = spark.createDataFrame(static_rows, RESULT_SCHEMA)
    for p in parts:
        out = out.unionByName(p)
    return out


class GateFailed(RuntimeError):
    """Raised when a suite has failing checks; ``failures`` lists them."""

    def __init__(self, layer: str, failures: list):
        self.layer = layer
        self.failures = failures
        names = ", ".join(f"{r['table_name']}.{r['check_name']}({r['column_name']})={r['value']}" for r in failures)
        super().__init__(f"{layer} checks failed: {names}")


@dataclass
class SuiteOutcome:
    """Outcome of one evaluated suite: the rows and whether all passed."""

    layer: str
    rows: list

    @property
    def checks(self) -> int:
        return len(self.rows)

    @property
    def failed(self) -> int:
        return sum(1 for r in self.rows if not r["passed"])

    @property
    def ok(self) -> bool:
        return self.failed == 0

    def raise_if_failed(self) -> None:
        if not self.ok:
            raise GateFailed(self.layer, [r for r in self.rows if not r["passed"]])


def gate(
    spark: SparkSession,
    layer: str,
    suite: Sequence[tuple[str, DataFrame, Sequence[Check]]],
    *,
    observed: Mapping[str, Mapping[str, object]] | None = None,
    raise_on_failure: bool = True,
) -> SuiteOutcome:
    """Evaluate ``suite`` and stop (raise ``GateFailed``) when any check fails.

    The outcome table has one row per check, so collecting it is bounded by
    the suite, not by the data.
    """
    outcome = SuiteOutcome(layer, evaluate(spark, suite, observed).collect())
    warn_at = {
        (table, c.name, c.column): c.params["warn_above"]
        for table, _, checks in suite
        for c in checks
        if c.params.get("warn_above") is not None
    }
    for r in outcome.rows:
        limit = warn_at.get((r["table_name"], r["check_name"], r["column_name"]))
        if limit is not None and r["value"] is not None and r["value"] > limit:
            log.warning("%s: %s.%s(%s) = %s is above the warning level %s", layer, r["table_name"], r["check_name"], r["column_name"], r["value"], limit)
    if not outcome.ok:
        log.error("%s: %d of %d checks failed", layer, outcome.failed, outcome.checks)
        if raise_on_failure:
            outcome.raise_if_failed()
    return outcome
