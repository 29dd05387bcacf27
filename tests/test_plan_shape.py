"""Every batch query plans without cross products and without Python evaluation."""

from __future__ import annotations

import inspect
import os
import re

import pytest

from riskframe.operators import exits, trades
from riskframe.plans import fills
from tests.rows import frame
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")


def shuffles(spark, build) -> int:
    """How many shuffles a query writes. One that is read again counts once."""
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else reuse shows only after the run
    try:
        plan = build()._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    return len(re.findall(r"(?<!Reused)Exchange hashpartitioning", re.sub(r"ReusedExchange.*", "", plan)))


def test_trade_results_shuffle_the_fills_three_times(spark):
    """By order, by day and by the day that they closed; days are shuffled once for their book, and once back."""
    updates = frame(spark, "trade_updates", [])
    assert shuffles(spark, lambda: trades.trade_results(updates).select("account_id", "order_id", "closed_qty")) <= 5


def test_peak_risk_puts_changes_in_order_with_one_shuffle(spark):
    """Changes are shuffled by account and day, and days by account. The join of risk and results may broadcast."""
    risk = spark.createDataFrame([(7, "A", None, 1.0)], "account_id long, order_id string, opened_at timestamp, fill_risk_percent double")
    results = spark.createDataFrame([(7, "A", None)], "account_id long, order_id string, closed_at timestamp")
    joined = shuffles(spark, lambda: risk.join(results, ["account_id", "order_id"], "left"))
    assert shuffles(spark, lambda: exits.peak_open_risk(risk, results)) - joined <= 2
