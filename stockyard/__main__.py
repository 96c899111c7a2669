"""Run one job from the command line.

    python -m stockyard <job> <folder> [--out PATH] [--show N]

``folder`` holds the landed tables as ``<table>.parquet``. With ``--out`` the
result is written there as Parquet (a new path); otherwise ``--show`` rows
are printed. ``python -m stockyard --list`` names the jobs.

A job whose result reports outcomes (a ``passed`` column, or a ``status``
column as in the warehouse runs) exits with status 1 when any check or layer
failed, so a scheduler stops what depends on it.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys

from pyspark.sql import SparkSession

from stockyard.jobs import analytics, checks, columns, generic_tests, history, io, models, operators, prices
from stockyard.session import apply_scale_settings, folder_bytes

MODULES = (models, checks, columns, generic_tests, operators, io, analytics, prices, history)


def available_jobs() -> dict:
    found = {}
    for m in MODULES:
        for name, fn in inspect.getmembers(m, inspect.isfunction):
            if fn.__module__ == m.__name__ and not name.startswith("_"):
                if list(inspect.signature(fn).parameters) == ["spark", "folder"]:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m stockyard", description="Run a stockyard job over a folder of tables.")
    parser.add_argument("job", nargs="?", choices=sorted(jobs), metavar="job")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out", help="write the result here as Parquet (the path must not exist yet)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--size-shuffles", action="store_true", help="size shuffle partitions and splits from the folder's bytes")
    args = parser.parse_args(argv)
    if args.list:
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").split("\n")[0]
            print(f"{name:34s} {doc}")
        return 0
    if not args.job or not args.folder:
        parser.error("job and folder are required")
    spark = SparkSession.builder.appName(f"stockyard-{args.job}").getOrCreate()
    if args.size_shuffles:
        apply_scale_settings(spark, folder_bytes(spark, args.folder))
    errors = ErrorCount()
    logging.getLogger("stockyard").addHandler(errors)
    result = jobs[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 1 if errors.seen or failed(result) else 0


class ErrorCount(logging.Handler):
    """Counts logged errors, by which jobs that return other results report failed checks."""

    def __init__(self) -> None:
        super().__init__(logging.ERROR)
        self.seen = 0

    def emit(self, record: logging.LogRecord) -> None:
        self.seen += 1


def failed(result) -> bool:
    """True when an outcome table reports a failing check or layer."""
    from pyspark.sql import functions as F

    if "passed" in result.columns:
        return result.where(~F.col("passed")).limit(1).count() > 0
    if "status" in result.columns:
        return result.where(F.col("status") == "failed").limit(1).count() > 0
    return False


if __name__ == "__main__":
    sys.exit(main())
