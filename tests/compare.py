"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

TABLES = (
    "ticks",
    "bars",
    "profiles",
    "profile_payloads",
    "locations",
    "fetch_log",
    "listing_periods",
    "watchlist",
)


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return _canon(float(v), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def spark_rows(df: DataFrame, digits: int = 9) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (TimestampType, TimestampNTZType)):
            cols.append(F.date_format(F.col(f"`{f.name}`"), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    return [tuple(_canon(v, digits) for v in r) for r in df.select(*cols).collect()]


def duck_rows(con, sql: str, digits: int = 9) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    return names, [tuple(_canon(v, digits) for v in r) for r in res.fetchall()]


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def _close_enough(got: list[tuple], expected: list[tuple]) -> bool:
    """Row by row after sorting, floats equal within a relative 1e-9."""
    if len(got) != len(expected):
        return False

    def coarse(row):
        return _key(tuple(float(f"{v:.5g}") if isinstance(v, float) else v for v in row))

    for a, b in zip(sorted(got, key=coarse), sorted(expected, key=coarse)):
        if len(a) != len(b):
            return False
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12):
                    return False
            elif x != y:
                return False
    return True


def assert_same(df: DataFrame, con, sql: str, digits: int = 9) -> None:
    names, expected = duck_rows(con, sql, digits)
    got = spark_rows(df, digits)
    assert [n.lower() for n in df.columns] == [n.lower() for n in names], (df.columns, names)
    if Counter(got) != Counter(expected) and not _close_enough(spark_rows(df, 17), duck_rows(con, sql, 17)[1]):
        missing = Counter(expected) - Counter(got)
        extra = Counter(got) - Counter(expected)
        raise AssertionError(
            f"{len(got)} rows vs {len(expected)} expected; "
            f"missing {sorted(missing, key=_key)[:5]}; unexpected {sorted(extra, key=_key)[:5]}"
        )
