"""Pending book, fill matching, fill risk and protective exits."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from riskframe.operators import fills, planning
from tests.rows import T0, account, ack, frame, intent, update


def _book(spark, intents, accounts, acks):
    plans = planning.plan_orders(frame(spark, "order_intents", intents), frame(spark, "accounts", accounts))
    return fills.pending_orders(planning.accepted(plans), frame(spark, "order_acks", acks))


def test_pending_only_for_acknowledged_accepted_plans(spark):
    intents = [intent(1, 7, "AAPL", "buy", 98.0, 100.0), intent(2, 7, "TSLA", "sell", 205.0, 200.0),
               intent(3, 7, "X", "BUY", 98.0, 100.0), intent(4, 7, "Y", "buy", 98.0, 100.0)]
    acks = [ack(1, "O1"), ack(1, "O1"), ack(2, None, '{"message":"no funds"}'), ack(3, "O3")]
    book = {r.order_id: r for r in _book(spark, intents, [account(7, "10000", 2.0, 3.0)], acks).collect()}
    assert set(book) == {"O1"}
    assert (book["O1"].qty, book["O1"].stop_loss_price, book["O1"].take_profit_price) == (100, 98.0, 106.0)


def _classified(spark, updates, intents=None, acks=None):
    intents = intents or [intent(1, 7, "AAPL", "buy", 98.0, 100.0)]
    acks = acks or [ack(1, "O1")]
    book = _book(spark, intents, [account(7, "10000", 2.0, 3.0)], acks)
    opening = fills.opening_fills(frame(spark, "trade_updates", updates))
    return fills.match_fills(opening, book), book


def test_match_order_and_reasons(spark):
    ups = [
        update(3, 7, "O1", price=None, ts=T0),
        update(5, 7, "O1", price=100.5, ts=T0 + dt.timedelta(minutes=2)),
        update(4, 7, "O1", price=100.7, ts=T0 + dt.timedelta(minutes=5)),
        update(4, 7, "O1", price=100.7, ts=T0 + dt.timedelta(minutes=5)),
        update(6, 7, "O9", price=10.0),
        update(7, 7, "O1", event="partial_fill", price=100.0),
        update(8, 7, "O1", price=101.0, intent="sell_to_close"),
        update(9, 7, "O1", price=101.0, intent=None),
    ]
    classified, _ = _classified(spark, ups)
    got = {r.update_id: r.match_status for r in classified.collect()}
    assert got == {3: "no_fill_price", 5: "matched", 4: "duplicate_fill", 6: "unknown_order"}


def test_equal_times_break_on_update_id(spark):
    ups = [update(12, 7, "O1", price=101.0, ts=T0), update(11, 7, "O1", price=100.0, ts=T0)]
    classified, _ = _classified(spark, ups)
    assert {r.update_id: r.match_status for r in classified.collect()} == {11: "matched", 12: "duplicate_fill"}


def test_fill_risk_examples(spark):
    intents = [intent(1, 7, "AAPL", "buy", 98.0, 100.0), intent(2, 7, "SPY1", "buy", 4.5, 5.0, True)]
    ups = [update(1, 7, "O1", price=100.5), update(2, 7, "O2", price=5.25)]
    book = _book(spark, intents, [account(7, "10000", 2.0, 3.0)], [ack(1, "O1"), ack(2, "O2")])
    # qty: stock 200 / 2 = 100; option 200 / 0.5 / 100 = 4
    matched = fills.matched(fills.match_fills(fills.opening_fills(frame(spark, "trade_updates", ups)), book))
    risk = {r.order_id: r for r in fills.risk_records(matched).collect()}
    assert risk["O1"].fill_risk_percent == 2.5 and risk["O2"].fill_risk_percent == 3.0
    assert risk["O1"].opened_date == T0.date() and risk["O1"].opened_at == T0 + dt.timedelta(minutes=1)


def test_zero_equity_gives_null_risk(spark):
    book = _book(spark, [intent(1, 7, "AAPL", "buy", 98.0, 100.0)], [account(7, "10000", 2.0)], [ack(1, "O1")])
    book = book.withColumn("account_value", F.lit(0.0))
    matched = fills.matched(fills.match_fills(
        fills.opening_fills(frame(spark, "trade_updates", [update(1, 7, "O1", price=100.5)])), book))
    assert fills.risk_records(matched).collect()[0].fill_risk_percent is None


@pytest.mark.parametrize("qty, oco, stop", [(1, None, 1), (2, 1, 1), (3, 2, 1), (5, 2, 3), (7, 4, 3)])
def test_stock_exit_split(spark, qty, oco, stop):
    # equity 100 * qty at 1% risk with delta 1 gives the wanted quantity
    intents = [intent(1, 7, "AAPL", "buy", 99.0, 100.0)]
    book = _book(spark, intents, [account(7, str(100 * qty), 1.0, 3.0)], [ack(1, "O1")])
    matched = fills.matched(fills.match_fills(
        fills.opening_fills(frame(spark, "trade_updates", [update(1, 7, "O1", price=100.0)])), book))
    exits = {r.role: r for r in fills.exit_orders(matched).collect()}
    assert (exits["exit_oco"].qty if "exit_oco" in exits else None) == oco
    assert exits["exit_stop"].qty == stop
    assert exits["exit_stop"].side == "sell" and exits["exit_stop"].time_in_force == "gtc"
    if oco:
        assert (exits["exit_oco"].type, exits["exit_oco"].order_class, exits["exit_oco"].limit_price,
                exits["exit_oco"].stop_price) == ("limit", "oco", 103.0, 99.0)


def test_option_exit_and_limit_orders(spark):
    intents = [intent(1, 7, "SPY1", "buy", 4.5, 5.0, True), intent(2, 7, "TSLA", "sell", 205.0, 200.0)]
    book = _book(spark, intents, [account(7, "10000", 2.0, 3.0)], [ack(1, "O1"), ack(2, "O2")])
    matched = fills.matched(fills.match_fills(
        fills.opening_fills(frame(spark, "trade_updates", [update(1, 7, "O1", price=5.0)])), book))
    (ex,) = fills.exit_orders(matched).collect()
    assert (ex.role, ex.side, ex.qty, ex.type, ex.time_in_force, ex.stop_price, ex.limit_price) == (
        "exit_stop", "sell", 4, "stop", "day", 4.5, None)
    (lim,) = fills.limit_orders(book).collect()
    assert (lim.intent_id, lim.side, lim.qty, lim.limit_price, lim.role) == (2, "buy", 40, 185.0, "limit")


def test_unfilled_keeps_partial_cancelled_and_unpriced(spark):
    intents = [intent(i, 7, f"S{i}", "buy", 98.0, 100.0) for i in (1, 2, 3, 4)]
    acks = [ack(i, f"O{i}") for i in (1, 2, 3, 4)]
    ups = [update(1, 7, "O1", price=100.0), update(2, 7, "O2", event="partial_fill", price=100.0),
           update(3, 7, "O2", event="canceled"), update(4, 7, "O3", price=None)]
    classified, book = _classified(spark, ups, intents, acks)
    left = sorted(r.order_id for r in fills.unfilled_orders(book, classified).collect())
    assert left == ["O2", "O3", "O4"]


def test_exit_quantities_sum_to_plan(spark):
    intents = [intent(i, 7, "AAPL", "buy", 99.0, 100.0) for i in range(1, 40)]
    accounts = [account(7, "1234567", 0.37, 3.0)]
    acks = [ack(i, f"O{i}") for i in range(1, 40)]
    ups = [update(i, 7, f"O{i}", price=100.0) for i in range(1, 40)]
    classified, book = _classified(spark, ups, intents, acks)
    exits = fills.exit_orders(fills.matched(classified)).groupBy("intent_id").agg(F.sum("qty").alias("q"))
    planned = book.select("intent_id", "qty")
    bad = exits.join(planned, "intent_id").filter(F.col("q") != F.col("qty")).count()
    assert bad == 0 and exits.count() == 39
