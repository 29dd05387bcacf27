"""Order planning: worked validation, sizing and target examples, plus edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskframe.operators import planning
from riskframe.sources.tickets import ingest_tickets
from tests.rows import account, frame, intent


def _plans(spark, intents, accounts):
    return {r.intent_id: r for r in planning.plan_orders(
        frame(spark, "order_intents", intents), frame(spark, "accounts", accounts)).collect()}


@pytest.mark.parametrize(
    "side, entry, stop, reason",
    [
        ("buy", 100.0, 95.0, None),
        ("buy", 100.0, 105.0, "stop_wrong_side"),
        ("sell", 100.0, 105.0, None),
        ("sell", 100.0, 95.0, "stop_wrong_side"),
        ("invalid", 100.0, 95.0, "bad_side"),
        ("BUY", 100.0, 95.0, "bad_side"),
        (" buy", 100.0, 95.0, "bad_side"),
        ("buy", 100.0, 100.0, None),
        ("buy", float("nan"), 95.0, "bad_number"),
        ("sell", float("inf"), 95.0, "bad_number"),
        ("buy", None, 95.0, "bad_number"),
    ],
)
def test_validation(spark, side, entry, stop, reason):
    df = planning.validate_intents(frame(spark, "order_intents", [intent(1, 1, "X", side, stop, entry)]))
    assert df.collect()[0].reject_reason == reason


@pytest.mark.parametrize(
    "entry, stop, risk_amount, is_options, qty",
    [
        (100.0, 98.0, 1000.0, False, 500),
        (100.0, 105.0, 500.0, False, 100),
        (5.0, 4.5, 1000.0, True, 20),
        (3.0, 4.0, 500.0, True, 5),
    ],
)
def test_sizing_examples(spark, entry, stop, risk_amount, is_options, qty):
    # risk_amount = equity * risk% / 100, with risk 1%
    side = "buy" if entry >= stop else "sell"
    plans = _plans(spark, [intent(1, 7, "X", side, stop, entry, is_options)],
                   [account(7, str(risk_amount * 100), risk=1.0, reward=3.0)])
    assert plans[1].qty == qty
    assert plans[1].reject_reason is None


@pytest.mark.parametrize("entry, stop, delta", [(100.0, 95.0, 5.0), (95.0, 100.0, 5.0), (100.0, 100.0, 0.0)])
def test_price_delta(spark, entry, stop, delta):
    side = "buy" if entry >= stop else "sell"
    plans = _plans(spark, [intent(1, 7, "X", side, stop, entry)], [account(7)])
    assert plans[1].price_delta == delta


def test_targets_and_entry_examples(spark):
    accounts = [account(1, "10000", risk=1.0, reward=3.0), account(2, "10000", risk=2.0, reward=3.0)]
    intents = [
        intent(10, 1, "X", "buy", 98.0, 100.0),
        intent(11, 1, "X", "sell", 102.0, 100.0),
        intent(12, 2, "AAPL", "buy", 98.0, 100.0),
        intent(13, 2, "TSLA", "sell", 205.0, 200.0),
    ]
    plans = _plans(spark, intents, accounts)
    assert plans[10].take_profit_price == 106.0
    assert plans[11].take_profit_price == 94.0
    assert (plans[12].qty, plans[12].take_profit_price) == (100, 106.0)
    assert (plans[13].qty, plans[13].take_profit_price) == (40, 185.0)
    entries = {r.intent_id: r for r in planning.entry_orders(
        planning.plan_orders(frame(spark, "order_intents", intents), frame(spark, "accounts", accounts))
    ).collect()}
    assert (entries[12].side, entries[12].type, entries[12].time_in_force) == ("buy", "market", "gtc")
    assert entries[13].side == "sell" and entries[13].qty == 40


def test_budget_defaults(spark):
    budgets = {r.account_id: r for r in planning.risk_budgets(frame(spark, "accounts", [
        account(1, "10000"), account(2, None), account(3, ""), account(4, "-1520.33"),
        account(5, "62137.6500", risk=0.5, reward=2.5),
    ])).collect()}
    assert (budgets[1].risk_amount, budgets[1].risk_reward, budgets[1].risk_pct) == (25.0, 5.0, 0.0025)
    assert budgets[2].account_value == 0.0 and budgets[2].risk_amount == 0.0
    assert budgets[3].account_value == 0.0
    assert budgets[4].account_value == -1520.33
    assert budgets[5].account_value == 62137.65 and budgets[5].risk_reward == 2.5


@pytest.mark.parametrize("risk, qty, reason", [(5.0, 2, None), (7.0, 4, None), (1.0, None, "non_positive_qty")])
def test_sizing_rounds_half_even(spark, risk, qty, reason):
    # delta 2: 5/2 = 2.5 -> 2, 7/2 = 3.5 -> 4, 1/2 = 0.5 -> 0
    plans = _plans(spark, [intent(1, 7, "X", "buy", 98.0, 100.0)], [account(7, str(risk * 100), risk=1.0)])
    assert (plans[1].qty, plans[1].reject_reason) == (qty, reason)


def test_first_reason_wins(spark):
    plans = _plans(spark, [
        intent(1, 7, "X", "buy", 100.0, 100.0),
        intent(2, 7, "X", "buy", 95.0, float("nan")),
        intent(3, 999, "X", "buy", 95.0, 100.0),
        intent(4, 999, "X", "sell", 95.0, 100.0),
        intent(5, 7, "X", "buy", 1e-300, 1.0),
        intent(6, 8, "X", "buy", 95.0, 100.0),
    ], [account(7), account(8, "0")])
    assert plans[1].reject_reason == "zero_delta"
    assert plans[2].reject_reason == "bad_number" and plans[2].price_delta is None
    assert plans[3].reject_reason == "unknown_account" and plans[3].account_value is None
    assert plans[4].reject_reason == "stop_wrong_side"
    assert plans[5].reject_reason is None
    assert plans[6].reject_reason == "non_positive_qty" and plans[6].account_value == 0.0
    big = _plans(spark, [intent(1, 7, "X", "buy", 99.999999999, 100.0)], [account(7, "1e30", risk=3.0)])
    assert big[1].reject_reason == "bad_number" and big[1].qty is None


@pytest.mark.parametrize(
    "side, entry, stop, reward, target",
    [
        ("buy", 10.00, 9.97, 2.5, 10.07),
        ("buy", 100.0, 99.75, 2.5, 100.62),
        ("sell", 10.0, 15.0, 5.0, -15.0),
    ],
)
def test_target_rounding(spark, side, entry, stop, reward, target):
    plans = _plans(spark, [intent(1, 7, "X", side, stop, entry)], [account(7, "1000000", reward=reward)])
    assert plans[1].take_profit_price == target


def test_repeated_intents_plan_once(spark):
    row = intent(1, 7, "X", "buy", 95.0, 100.0)
    df = planning.plan_orders(frame(spark, "order_intents", [row, row, row]), frame(spark, "accounts", [account(7)]))
    assert df.count() == 1


def test_overshoot_and_reject_summary(spark):
    intents = [intent(1, 7, "X", "buy", 98.0, 100.0), intent(2, 7, "X", "BUY", 98.0, 100.0),
               intent(3, 7, "X", "Sell", 98.0, 100.0), intent(4, 5, "X", "buy", 98.0, 100.0)]
    plans = planning.plan_orders(frame(spark, "order_intents", intents),
                                 frame(spark, "accounts", [account(7, "700", risk=1.0)]))
    over = planning.budget_overshoot(plans).collect()
    assert [(r.intent_id, r.qty, r.planned_risk, r.overshoot) for r in over] == [(1, 4, 8.0, 1.0)]
    summary = {(r.account_id, r.reject_reason): r.intents for r in planning.reject_summary(plans).collect()}
    assert summary == {(7, "bad_side"): 2, (5, "unknown_account"): 1}


def test_ticket_parsing(spark):
    # made-up ticket text, including junk the parser must reject
    lines = [
        (1, 7, "aapl buy 98 100"),
        (2, 7, "AAPL buy 98"),
        (3, 7, "AAPL BUY 98 100"),
        (4, 7, "AAPL buy 1d 100"),
        (5, 7, "  msft\tsell 105  100 \r"),
        (6, 7, "QRVX buy 3.8464e+02 4.0882e+02"),
        (7, 7, "X buy 1,000.5 2"),
        (8, 7, "X buy nan 2"),
        (9, 7, "X buy １２ 13"),
        (10, 7, ""),
        (11, 7, "X sell --5 2"),
        (12, 7, "AHTUJ BUY 236.80 237.54 #swing"),
        (13, 7, "X buy .5 1."),
    ]
    got = {r.intent_id: r for r in ingest_tickets(frame(spark, "ticket_lines", lines)).collect()}
    assert (got[1].symbol, got[1].side, got[1].stop_loss_price, got[1].entry_price, got[1].reject_reason) == (
        "AAPL", "buy", 98.0, 100.0, None)
    assert got[2].reject_reason == "bad_arity" and got[2].symbol is None
    assert got[3].reject_reason == "bad_side" and got[3].symbol == "AAPL"
    assert got[4].reject_reason == "bad_number" and got[4].stop_loss_price is None and got[4].entry_price == 100.0
    assert (got[5].symbol, got[5].side, got[5].stop_loss_price, got[5].reject_reason) == ("MSFT", "sell", 105.0, None)
    assert got[6].stop_loss_price == 384.64 and got[6].reject_reason is None
    for i in (7, 8, 9, 11):
        assert got[i].reject_reason == "bad_number", i
    assert got[10].reject_reason == "bad_arity"
    assert got[12].reject_reason == "bad_arity"
    assert (got[13].stop_loss_price, got[13].entry_price, got[13].reject_reason) == (0.5, 1.0, None)
    assert all(r.is_options is False for r in got.values())


def test_ticket_plans_keep_parse_reason(spark):
    lines = [(1, 7, "AAPL BUY 98 100"), (2, 7, "AAPL buy 98 100"), (3, 8, "AAPL buy 98 100")]
    planned = planning.plan_intents(
        ingest_tickets(frame(spark, "ticket_lines", lines)),
        planning.risk_budgets(frame(spark, "accounts", [account(7, "10000", risk=2.0)])),
    )
    got = {r.intent_id: (r.reject_reason, r.qty) for r in planned.collect()}
    assert got == {1: ("bad_side", None), 2: (None, 100), 3: ("unknown_account", None)}
    entries = planning.entry_orders(planned).select("intent_id", "time_in_force").collect()
    assert [tuple(r) for r in entries] == [(2, "gtc")]


def test_plan_has_no_python_or_cartesian(spark):
    plans = planning.plan_orders(frame(spark, "order_intents", [intent(1, 7, "X", "buy", 95.0, 100.0)]),
                                 frame(spark, "accounts", [account(7)]))
    plan = plans._jdf.queryExecution().executedPlan().toString()
    assert "Cartesian" not in plan and "Python" not in plan and "BatchEvalPython" not in plan
    assert plans.filter(F.col("qty").isNotNull()).count() == 1
