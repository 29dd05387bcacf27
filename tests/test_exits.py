"""Replaced exits, exits without a position, and risk over time, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os

from riskframe.operators import exits
from riskframe.plans import jobs
from tests.rows import T0, frame, update
from tests.table_files import write_table, write_tables


def exit_update(update_id, order_id, event="new", side="sell", qty=5.0, stop=90.0, account_id=7):
    order = (order_id, "AAPL", side, "stop", qty, "new", None, stop, None, f"{side}_to_close")
    return (update_id, account_id, T0 + dt.timedelta(minutes=update_id), event, order)


def replacement(number, old, new, qty=5.0, stop=91.0, account_id=7):
    return (number, account_id, T0 + dt.timedelta(hours=number), old, new, qty, None, stop)


def followed(spark, updates, replacements):
    table = frame(spark, "trade_updates", updates), frame(spark, "order_replacements", replacements)
    return {r.order_id: r for r in exits.follow_replacements(*table).collect()}


def test_exit_is_followed_through_its_replacements(spark):
    updates = [exit_update(1, "A"), exit_update(2, "B"), exit_update(3, "C", "canceled"), exit_update(4, "D"), update(5, 7, "E", "new")]
    chain = [replacement(10 + i, f"B{i}" if i else "B", f"B{i + 1}", stop=91.0 + i) for i in range(40)]
    others = [
        replacement(5, "A", "X"), replacement(5, "A", "X"), replacement(6, "A", "Y"),  # delivered twice; replaced although gone
        replacement(4, "X", "Z"),  # came before X took over
        replacement(7, "B", "W", account_id=8), replacement(60, "E", "V"), replacement(61, "D", "D", stop=None), replacement(62, "D", "D2", stop=None),
    ]
    got = followed(spark, updates, chain + others)
    assert {k: (r.replacements, r.current_order_id, r.first_stop_price, r.stop_price, r.standing) for k, r in got.items()} == {
        "A": (1, "X", 90.0, 91.0, True), "B": (40, "B40", 90.0, 130.0, True), "C": (0, "C", 90.0, 90.0, False), "D": (2, "D2", 90.0, None, True)}
    assert followed(spark, [], chain) == {} and followed(spark, updates, [])["B"].replacements == 0


def test_chain_with_a_filled_order_is_not_standing(spark):
    got = followed(spark, [exit_update(1, "A"), update(2, 7, "A2", "fill", 90.0)], [replacement(1, "A", "A1"), replacement(2, "A1", "A2"), replacement(3, "A2", "A3")])
    assert (got["A"].current_order_id, got["A"].standing) == ("A3", False)


def test_orphaned_exits_are_cancelled_once(spark, scratch):
    # The position of account 7 is closed; account 8 still holds one.
    closed = [update(1, 7, "O1", price=100.0, qty=5.0), exit_update(2, "S1", "fill"), exit_update(3, "S2")]
    held = [update(4, 8, "O2", price=100.0, qty=5.0), exit_update(5, "S3", account_id=8)]
    write_tables(scratch, [[]], [closed + held])
    write_table(scratch, "order_replacements", [[replacement(1, "S2", "S9")]])
    out = os.path.join(scratch, "cancels")
    for _ in range(2):
        jobs.write_cancel_requests(spark, scratch, out)
    assert [(r.account_id, r.order_id, r.cancel_order_id) for r in spark.read.parquet(out).collect()] == [(7, "S2", "S9")]


def test_peak_risk_counts_what_is_open_together(spark):
    at = lambda hours: T0 + dt.timedelta(hours=hours)
    risk = [
        (1, "A", at(0), 1.5), (1, "B", at(30), 2.0), (1, "C", at(40), None), (1, "D", at(50), 2.0),
        (2, "E", at(1), float("nan")), (3, "F", at(5), 9.0),
    ]
    closings = [(1, "A", at(40)), (1, "B", at(50)), (3, "F", at(5))]
    got = exits.peak_open_risk(
        spark.createDataFrame(risk, "account_id long, order_id string, opened_at timestamp, fill_risk_percent double"),
        spark.createDataFrame(closings, "account_id long, order_id string, closed_at timestamp"),
    )
    assert sorted(map(tuple, got.collect())) == [(1, 3.5, at(30), 2), (2, 0.0, at(1), 1)]


def test_peak_risk_leaves_out_days_start_with_nothing_open(spark):
    at = lambda hours: T0 + dt.timedelta(hours=hours)
    # An account with a negative value has negative risk, so that nothing open would look like its peak.
    risk = spark.createDataFrame(
        [(1, "A", at(0), -2.0), (1, "B", at(50), -3.0), (2, "C", at(0), 1.0), (2, "D", at(25), -1.5)],
        "account_id long, order_id string, opened_at timestamp, fill_risk_percent double",
    )
    closings = spark.createDataFrame([(1, "A", at(30)), (2, "C", at(26))], "account_id long, order_id string, closed_at timestamp")
    got = exits.peak_open_risk(risk, closings)
    assert sorted(map(tuple, got.collect())) == [(1, -2.0, at(0), 1), (2, 1.0, at(0), 1)]


def test_peak_risk_reads_the_positions_once(spark, scratch):
    columns = "account_id long, order_id string, opened_at timestamp, fill_risk_percent double"
    spark.createDataFrame([(1, "A", T0, 1.0)], columns).write.parquet(os.path.join(scratch, "risk"))
    risk = spark.read.schema(columns).parquet(os.path.join(scratch, "risk"))
    closings = spark.createDataFrame([(1, "A", None)], "account_id long, order_id string, closed_at timestamp")
    plan = exits.peak_open_risk(risk, closings)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parquet") == 1
