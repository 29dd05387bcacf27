"""Approximate queries stay within their allowed error of the exact answers."""

from __future__ import annotations

import math
import os

import pytest

from riskframe.plans import fills
from riskframe.plans import sql as ref
from tests.compare import duckdb_over


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_slippage_quantiles_within_rank_error(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = {r.symbol: r for r in fills.slippage_quantiles_approx(spark, data_dir).collect()}
    con = duckdb_over(data_dir)
    values = {}
    for symbol, pct in con.sql(ref.FILL_SLIPPAGE_SQL).select("symbol, slippage_percent").fetchall():
        if pct is not None:
            values.setdefault(symbol, []).append(pct)
    assert set(got) == set(values)
    for symbol, xs in values.items():
        xs.sort()
        n = len(xs)
        assert got[symbol].fills == n
        slack = max(1, math.floor(0.01 * n))
        for q, value in ((0.5, got[symbol].p50), (0.95, got[symbol].p95)):
            target = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, x in enumerate(xs) if x == value]
            assert ranks and any(abs(r - target) <= slack for r in ranks), (symbol, q, value)
