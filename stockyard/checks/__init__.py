"""Data-quality checks: build them with the functions below, evaluate them with
``evaluate`` (an outcome table) or ``gate`` (which stops a run on failure)."""

from stockyard.checks.suite import (
    Check,
    GateFailed,
    duplicate_count,
    evaluate,
    failed_rows,
    gate,
    invalid_count,
    min_threshold,
    missing_count,
    schema,
    violations,
)

__all__ = [
    "Check",
    "GateFailed",
    "duplicate_count",
    "evaluate",
    "failed_rows",
    "gate",
    "invalid_count",
    "min_threshold",
    "missing_count",
    "schema",
    "violations",
]
