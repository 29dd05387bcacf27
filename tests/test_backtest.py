"""Plans replayed on later prices, and accounts valued by day, on small made-up rows."""

from __future__ import annotations

import datetime as dt

from riskframe.operators import backtest, planning, valuation
from tests.rows import T0, account, frame, intent, update


def minutes(n):
    return T0 + dt.timedelta(minutes=n)


def replay(spark, intents, updates):
    plans = planning.accepted(planning.plan_orders(frame(spark, "order_intents", intents), frame(spark, "accounts", [account(7, risk=1.0, reward=2.0)])))
    created = spark.createDataFrame([(i[0], i[-1]) for i in intents], "intent_id long, created_at timestamp")
    prices = backtest.traded_prices(frame(spark, "trade_updates", updates))
    return {r.intent_id: r for r in backtest.backtest(plans.join(created, "intent_id"), prices).collect()}


def test_exits_close_at_the_first_price_that_reaches_them(spark):
    # 100 is at risk with a stop 10 away: 10 shares, 5 of them with a target 20 away.
    intents = [intent(1, 7, "AAPL", "buy", 90.0, 100.0), intent(2, 7, "AAPL", "sell", 110.0, 100.0), intent(3, 7, "NONE", "buy", 90.0, 100.0),
               intent(4, 7, "AAPL", "buy", 90.0, 100.0, created=minutes(5000)), intent(5, 7, "AAPL", "buy", 90.0, 100.0, created=minutes(9000))]
    updates = [
        update(1, 8, "A", price=50.0, ts=T0),  # not after the plans
        update(2, 8, "B", price=101.0, ts=minutes(1)),
        update(2, 8, "B", price=101.0, ts=minutes(1)),
        update(3, 8, "C", price=float("nan"), ts=minutes(2)),
        update(4, 8, "D", "new", price=1.0, ts=minutes(2)),
        update(5, 8, "E", "partial_fill", price=121.0, ts=minutes(2000)),  # the next day
        update(6, 8, "F", price=88.0, ts=minutes(5000)),
        update(7, 8, "G", price=95.0, ts=minutes(5001)),
    ]
    got = {k: (r.qty, r.entered_at, r.target_at, r.stop_at, r.open_qty, r.profit) for k, r in replay(spark, intents, updates).items()}
    assert got == {
        1: (10, minutes(1), minutes(2000), minutes(5000), 0, 5 * 19.0 - 5 * 13.0),
        2: (10, minutes(1), None, minutes(2000), 0, -200.0),
        3: (10, None, None, None, 0, 0.0),
        4: (10, minutes(5001), None, None, 10, 0.0),
        5: (10, None, None, None, 0, 0.0),
    }


def test_prices_of_one_instant_count_in_the_order_of_their_ids(spark):
    intents = [intent(1, 7, "AAPL", "buy", 90.0, 100.0)]
    same = [update(n, 8, str(n), price=p, ts=minutes(1)) for n, p in ((3, 130.0), (1, 80.0), (2, 100.0), (4, 70.0))]
    row = replay(spark, intents, same)[1]
    assert (row.fill_price, row.target_at, row.stop_at, row.profit) == (80.0, minutes(1), minutes(1), 5 * 40.0 - 5 * 10.0)
    assert replay(spark, intents, [])[1].entered_at is None


def test_only_the_search_for_the_stop_carries_the_plan(spark, monkeypatch):
    searches, search = [], backtest.first_reaching
    monkeypatch.setattr(backtest, "first_reaching", lambda rows, prices: searches.append(rows) or search(rows, prices))
    replay(spark, [intent(1, 7, "AAPL", "buy", 90.0, 100.0)], [update(1, 8, "A", price=101.0, ts=minutes(1))])
    assert {r.exit: r.plan is not None for r in searches[1].collect()} == {"stop": True, "target": False}


def test_accounts_are_valued_on_every_day(spark):
    day = lambda n: T0 + dt.timedelta(days=n)
    option = "ABC310321C00100000"
    updates = [
        update(1, 7, "A", price=10.0, qty=0.3, ts=day(0)), update(2, 7, "A", price=99.0, qty=5.0, ts=day(1)),  # a second fill of A
        update(3, 8, "B", price=20.0, qty=1.0, ts=day(2), side="sell"), update(4, 7, "C", price=30.0, qty=0.3, ts=day(3), side="sell"),
        update(5, 8, "D", price=2.0, qty=1.0, ts=day(4), symbol=option),
    ]
    got = valuation.daily_account_profit(frame(spark, "trade_updates", updates)).collect()
    assert {(r.account_id, (r.as_of_date - T0.date()).days): tuple(r)[2:] for r in got} == {
        (7, 0): (1, 3.0, 0.0), (7, 1): (1, 3.0, 0.0), (7, 2): (1, 6.0, 3.0), (7, 3): (0, 0.0, 6.0), (7, 4): (0, 0.0, 6.0),
        (8, 2): (1, -20.0, 0.0), (8, 3): (1, -30.0, -10.0), (8, 4): (2, 170.0, -10.0),
    }
    assert valuation.daily_account_profit(frame(spark, "trade_updates", [])).collect() == []
