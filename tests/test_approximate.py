"""Approximate jobs against exact answers computed by DuckDB, within their stated error."""

import bisect
import math
import os

import pytest

from stockyard.jobs import analytics
from tests.compare import duckdb_over
from tests.conftest import data_root


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_symbols_within_five_percent(spark, scale):
    folder = os.path.join(data_root(), scale)
    con = duckdb_over(folder)
    exact = {
        (v, d): n
        for v, d, n in con.execute(
            "SELECT venue, CAST(ts AS DATE), count(DISTINCT symbol) FROM ticks WHERE ts IS NOT NULL GROUP BY 1, 2"
        ).fetchall()
    }
    got = {(r.venue, r.day): r.distinct_symbols for r in analytics.approx_symbol_count(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_within_rank_tolerance(spark, scale):
    folder = os.path.join(data_root(), scale)
    con = duckdb_over(folder)
    prices = {}
    for sym, p in con.execute("SELECT symbol, price FROM ticks WHERE symbol IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)").fetchall():
        prices.setdefault(sym, []).append(p)
    for v in prices.values():
        v.sort()
    rows = analytics.approx_close_quantiles(spark, folder).collect()
    assert {r.symbol for r in rows} == set(prices)
    for r in rows:
        values = prices[r.symbol]
        n = len(values)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.95, r.p95)):
            target = math.ceil(q * n)
            lo = bisect.bisect_left(values, got) + 1
            hi = bisect.bisect_right(values, got)
            assert lo <= hi, "the estimate must be one of the prices"
            assert min(abs(rank - target) for rank in (lo, hi, min(max(target, lo), hi))) <= 0.01 * n + 1e-9
