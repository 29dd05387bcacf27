"""Fill and order analytics over one small day of trading, worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from riskframe.plans import fills
from tests.rows import T0, ack, intent, update
from tests.table_files import write_part, write_tables

DAY = T0.date()


def _minute(n):
    return T0 + dt.timedelta(minutes=n)


@pytest.fixture(scope="module")
def day() -> str:
    """One filled, one open, one failed and one unanswered order, and an ack without a plan."""
    folder = tempfile.mkdtemp(prefix="riskframe-test-")
    acks = [ack(1, "O1"), ack(2, "O2"), ack(3, None, "rejected"), ack(99, "O99")]
    ups = [
        update(1, 7, "O1", price=100.5),
        update(2, 7, "O2", event="new", symbol="TSLA"),
        update(3, 7, "O5", price=103.0, intent="sell_to_close"),
    ]
    write_tables(folder, [acks], [ups])
    write_part("order_intents", [intent(4, 7, "MSFT", "buy", 98.0, 100.0)],
               os.path.join(folder, "order_intents.parquet", "part-100.parquet"))
    return folder


@pytest.mark.parametrize("query, expected", [
    (fills.fill_slippage, [(7, "O1", 1, "AAPL", "buy", 100.0, 100.5, 0.5, 0.5)]),
    (fills.fill_latency, [(7, "O1", T0, _minute(1), 60.0)]),
    (fills.risk_log_daily, [(7, DAY, 1, 2.5, 2.5)]),
    (fills.risk_budget_breaches, [(7, "O1", 1, 2.0, 2.5, 0.5)]),
    (fills.ack_reconciliation, [(1, "acked", "O1"), (2, "acked", "O2"), (3, "failed", None),
                                (4, "missing_ack", None), (99, "ack_without_plan", "O99")]),
    (fills.account_activity, [(7, 4, 4, 0, 2, 1, 1)]),
])
def test_rows_of_the_day(spark, day, query, expected):
    assert sorted(tuple(r) for r in query(spark, day).collect()) == expected
