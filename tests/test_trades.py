"""Trade results, account performance, position reconciliation and exit coverage."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict, deque

from pyspark.sql import functions as F

from riskframe.operators import trades
from riskframe.plans import fills, jobs
from riskframe.sources.tables import Tables, type_positions
from tests.rows import T0, account, ack, frame, intent, update
from tests.table_files import write_table, write_tables


def closing(update_id, order_id, price, qty, **more):
    return update(update_id, 7, order_id, price=price, qty=qty, intent="sell_to_close", side="sell", **more)


def test_closing_fills_consume_the_oldest_quantity_first(spark):
    ups = [
        closing(1, "Z", 50.0, 9.0),  # nothing is open yet
        update(2, 7, "A", price=10.0, qty=5.0),
        update(3, 7, "B", price=20.0, qty=5.0),
        closing(4, "C", 12.0, 7.0),
        closing(5, "D", 30.0, 99.0),  # only 3 are left
        update(6, 7, "E", price=1.0, qty=2.0),
        update(6, 7, "E", price=1.0, qty=2.0),
        update(7, 7, "E", price=9.0, qty=2.0),  # a second fill of E
    ]
    got = {r.order_id: (r.closed_qty, r.closed_at and (r.closed_at - T0).seconds // 60, r.profit)
           for r in trades.trade_results(frame(spark, "trade_updates", ups)).collect()}
    assert got == {"A": (5.0, 4, 10.0), "B": (5.0, 5, 14.0), "E": (0.0, None, 0.0)}


def test_short_options_earn_when_the_price_falls(spark):
    option = "ABC310321C00100000"
    ups = [update(1, 7, "A", price=3.0, qty=2.0, intent="sell_to_open", side="sell", symbol=option),
           update(2, 7, "B", price=1.0, qty=1.0, intent="buy_to_close", symbol=option)]
    row = trades.trade_results(frame(spark, "trade_updates", ups)).first()
    assert (row.closed_qty, row.closed_at, row.profit) == (1.0, None, 200.0)


def assert_like_a_queue(updates, results):
    """Trade results are what walking through the fills with a queue gives."""
    first = {}
    rows = updates.where("event = 'fill' and order.filled_avg_price is not null").collect()
    for r in sorted(rows, key=lambda r: (r.event_ts, r.update_id)):
        way = r.order.position_intent
        if way:
            first.setdefault((r.account_id, r.order.id, way.endswith("open")), r)
    queues, want = defaultdict(deque), {}
    for (account_id, order_id, opens), r in first.items():
        way = r.order.position_intent
        queue = queues[account_id, r.order.symbol, way in ("buy_to_open", "sell_to_close")]
        if opens:
            want[account_id, order_id] = [0.0, 0.0]
            queue.append([order_id, r.order.qty, r.order.filled_avg_price])
            continue
        left = r.order.qty
        while left > 0 and queue:
            part = min(left, queue[0][1])
            done = want[account_id, queue[0][0]]
            done[0] += part
            done[1] += part * (r.order.filled_avg_price - queue[0][2]) * (1 if way == "sell_to_close" else -1)
            left -= part
            queue[0][1] -= part
            if queue[0][1] <= 0:
                queue.popleft()
    got = {(r.account_id, r.order_id): r for r in results.collect()}
    assert got.keys() == want.keys() and any(q for q, _ in want.values())
    for key, (qty, gain) in want.items():
        multiplier = 100 if len(got[key].symbol) > 15 else 1
        assert abs(got[key].closed_qty - qty) < 1e-6 and abs(got[key].profit - gain * multiplier) < 0.0051


def test_results_match_a_plain_queue(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    assert_like_a_queue(Tables(spark, data_dir).trade_updates, fills.trade_results(spark, data_dir))


def test_positions_stay_open_over_many_days(spark):
    """Days without openings, closings that reach back over days, and fills of nothing."""
    rng, ups = random.Random(5), []
    for n in range(600):
        hours = rng.randrange(24 * 30)
        opening = rng.random() < (0.9 if hours // 24 % 7 < 3 else 0.1)
        more = {"price": rng.choice([1.0, 2.5, 4.0]), "qty": rng.choice([0.0, 0.5, 1.0, 8.0]), "ts": T0 + dt.timedelta(hours=hours)}
        ups.append(update(n, 7, f"O{n}", **more) if opening else closing(n, f"O{n}", **more))
    updates = frame(spark, "trade_updates", ups)
    assert_like_a_queue(updates, trades.trade_results(updates))


def test_rows_that_lack_values_keep_their_results(spark):
    """Orders and accounts without an id, quantities and times that are missing, and rows that come twice."""
    no_time = list(update(1, 7, "A", price=10.0, qty=2.0))
    no_time[2] = None
    ups = [tuple(no_time), update(2, 7, "B", price=20.0, qty=None), update(3, 7, None, price=30.0, qty=1.0),
           closing(4, "C", 12.0, 2.5), closing(5, "D", 15.0, None),
           update(6, None, "A", price=1.0, qty=1.0), closing(7, "E", 9.0, 5.0)[:1] + (None,) + closing(7, "E", 9.0, 5.0)[2:]]
    got = trades.trade_results(frame(spark, "trade_updates", ups + ups[:4])).collect()
    minute = lambda at: at and (at - T0).seconds // 60
    assert {(r.account_id, r.order_id): (minute(r.opened_at), r.qty, r.closed_qty, minute(r.closed_at), r.profit) for r in got} == {
        (7, "A"): (None, 2.0, 2.0, 4, 4.0), (7, "B"): (2, None, 0.0, None, 0.0), (7, None): (3, 1.0, 0.5, None, -9.0),
        (None, "A"): (6, 1.0, 1.0, 7, 8.0),
    }
    assert len(got) == 4


def test_account_performance(spark):
    ups = []
    for n, price in enumerate((12.0, 9.0, 6.0, 11.0)):  # profits 2, -1, -4, 1
        ups += [update(2 * n + 1, 7, f"O{n}", price=10.0), closing(2 * n + 2, f"C{n}", price, 1.0)]
    pending = spark.createDataFrame([(7, "O0", 9.0), (7, "O1", 10.0)], "account_id long, order_id string, stop_loss_price double")
    budgets = spark.createDataFrame([(7, 5.0)], "account_id long, risk_reward double")
    results = trades.trade_results(frame(spark, "trade_updates", ups))
    got = trades.account_performance(results, pending, frame(spark, "accounts", [account(7)]), budgets).collect()
    assert [tuple(r) for r in got] == [(7, True, 4, 2, -2.0, 5.0, 2.0, 5.0)]


def test_performance_matches_a_plain_walk(spark, data_root):
    """Days that are added up give what walking through an account's trades gives."""
    data_dir = os.path.join(data_root, "sf0.01")
    closed = defaultdict(list)
    for r in fills.trade_results(spark, data_dir).where("closed_at is not null").collect():
        closed[r.account_id].append((r.closed_at, r.order_id, round(r.profit * 100)))
    want = {}
    for account_id, rows in closed.items():
        running = peak = fall = 0
        for *_, cents in sorted(rows):
            running += cents
            peak = max(peak, running)
            fall = max(fall, peak - running)
        want[account_id] = (len(rows), sum(cents > 0 for *_, cents in rows), running / 100, fall / 100)
    got = fills.account_performance(spark, data_dir).collect()
    assert {r.account_id: (r.trades, r.wins, r.profit, r.max_drawdown) for r in got} == want and want


def test_reconcile_positions(spark):
    ups = [update(1, 7, "A", qty=5.0), update(2, 7, "A", qty=5.0), update(3, 7, "B", qty=2.0, side="sell", intent=None),
           update(4, 7, "C", qty=1.0, symbol="SAME"), update(5, 7, "D", qty=4.0, symbol="LOG")]
    held = [(7, "AAPL", "+4", "1", None, "1", None), (7, "SAME", "1.00", "1", None, "1", None), (7, "NEW", "-2", "1", None, "1", None)]
    got = trades.reconcile_positions(frame(spark, "trade_updates", ups), type_positions(frame(spark, "positions", held)))
    assert {tuple(r) for r in got.collect()} == {(7, "AAPL", 3.0, 4.0, 1.0), (7, "LOG", 4.0, 0.0, -4.0), (7, "NEW", 0.0, -2.0, -2.0)}


def test_exit_coverage_counts_only_stops_in_the_outbox(spark):
    matched = spark.createDataFrame(
        [(7, "A", 1, "X", 10.0), (7, "B", 2, "X", 3.0)], "account_id long, order_id string, intent_id long, plan_symbol string, filled_qty double"
    )
    outbox = spark.createDataFrame(
        [(1, "exit_oco", 4, 9.0), (1, "exit_stop", 5, 9.0), (1, "entry", 10, None), (1, "exit_stop", 9, None)],
        "intent_id long, role string, qty long, stop_price double",
    )
    got = {r.order_id: (r.stop_qty, r.uncovered_qty, r.covered) for r in trades.exit_coverage(matched, outbox).collect()}
    assert got == {"A": (9, 1.0, False), "B": (0, 3.0, False)}


def test_requests_of_paper_and_live_accounts_never_meet(spark, scratch):
    outbox = spark.createDataFrame(
        [(n, 1, "entry", "X", "buy", 1, "market", None, "gtc", None, None) for n in (7, 8, 9)],
        "account_id long, intent_id long, role string, symbol string, side string, qty long, type string, "
        "order_class string, time_in_force string, limit_price double, stop_price double",
    ).withColumn("intent_id", F.col("account_id") * 10)
    accounts = frame(spark, "accounts", [account(7), (*account(8)[:3], False, *account(8)[4:])])
    for _ in range(2):  # a rerun adds nothing
        paths = jobs.split_outbox(outbox, accounts, scratch)
    names = ("paper_outbox", "live_outbox")
    stored = {name: sorted(r.account_id for r in spark.read.parquet(paths[name]).collect()) for name in names}
    assert stored == {"paper_outbox": [7], "live_outbox": [8, 9]}
    # An account that turns from live to paper leaves the live outbox.
    paths = jobs.split_outbox(outbox, frame(spark, "accounts", [account(7), account(8)]), scratch)
    stored = {name: sorted(r.account_id for r in spark.read.parquet(paths[name]).collect()) for name in stored}
    assert stored == {"paper_outbox": [7, 8], "live_outbox": [9]}


def test_stop_renewals_are_written_once(spark, data_root, scratch):
    data_dir, out = os.path.join(data_root, "sf0.001"), os.path.join(scratch, "renewals")
    counts = []
    for _ in range(2):
        paths = jobs.write_stop_renewals(spark, data_dir, out)
        counts.append(spark.read.parquet(paths["stop_renewals"]).count())
    rows = spark.read.parquet(paths["stop_renewals"])
    assert rows.select("intent_id").distinct().count() == rows.count()
    assert counts[0] == counts[1] > 0
    assert rows.filter("qty < 1 or role <> 'exit_renewal' or time_in_force <> 'day' or stop_price is null").isEmpty()


def test_renewed_stops_cover_what_is_still_open(spark, scratch):
    """One option position for each case: in part closed, closed, expired today, expiring tomorrow, never listed."""
    names = ["PART", "DONE", "TODAY", "LATER", "UNLISTED"]
    symbol = {name: f"{name}310307C00100000" for name in names}
    ups = []
    for n, name in enumerate(names, 1):
        ups.append(update(n, 7, f"O{n}", price=5.0, qty=3.0, symbol=symbol[name]))
    ups.append(update(11, 7, "C1", price=6.0, qty=1.5, intent="sell_to_close", side="sell", symbol=symbol["PART"]))
    ups.append(update(12, 7, "C2", price=6.0, qty=3.0, intent="sell_to_close", side="sell", symbol=symbol["DONE"]))
    write_tables(scratch, [[ack(n, f"O{n}") for n in range(1, 6)]], [ups])
    write_table(scratch, "order_intents", [[intent(n, 7, symbol[name], "buy", 4.5, 5.0, True) for n, name in enumerate(names, 1)]])
    ends = {"PART": 1, "DONE": 1, "TODAY": 0, "LATER": 1}
    listed = [(n, symbol[name], name, "call", T0.date() + dt.timedelta(days=days), 100.0) for n, (name, days) in enumerate(ends.items())]
    write_table(scratch, "option_contracts", [listed])
    rows = jobs.renew_option_stops(spark, scratch).collect()
    assert {(r.symbol, r.qty) for r in rows} == {(symbol["PART"], 1), (symbol["LATER"], 3), (symbol["UNLISTED"], 3)}
    assert {(r.as_of_date, r.role, r.side, r.stop_price) for r in rows} == {(T0.date(), "exit_renewal", "sell", 4.5)}
