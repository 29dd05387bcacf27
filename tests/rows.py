"""Inline input rows with the declared schemas (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from riskframe.sources import schemas

T0 = dt.datetime(2031, 3, 3, 14, 30)


def account(account_id, equity="10000", risk=None, reward=None):
    return (account_id, f"PA{account_id}", "USD", True, equity, risk, reward)


def intent(intent_id, account_id, symbol, side, stop, entry, is_options=False, created=T0):
    return (intent_id, account_id, symbol, side, stop, entry, is_options, created)


def frame(spark, name, rows):
    return spark.createDataFrame(rows, schemas.INPUTS[name])


def update(update_id, account_id, order_id, event="fill", price=None, intent="buy_to_open",
           ts=None, symbol="AAPL", side="buy", qty=1.0):
    ts = ts or T0 + dt.timedelta(minutes=update_id)
    order = (order_id, symbol, side, "market", qty, "filled", None, None, price, intent)
    return (update_id, account_id, ts, event, order)


def ack(intent_id, order_id=None, error=None, at=None):
    return (intent_id, order_id, error, at or T0)
