"""Jobs that write their results: later data settles earlier rows, reruns repeat none."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from riskframe.plans import fills, jobs, planning
from tests.rows import T0, ack, intent, update
from tests.table_files import write_part, write_table, write_tables

WRITTEN = {
    "plan_orders": (jobs.order_plans, planning.plan_orders),
    "plan_option_orders": (jobs.option_plans, planning.plan_option_orders),
    "option_entries": (jobs.option_entries, planning.option_order_entry),
    "ticket_entries": (jobs.ticket_entries, planning.ticket_order_entry),
    "pending_orders": (jobs.pending_orders, fills.record_pending_orders),
    "processed_fills": (jobs.processed_fills, fills.process_fills),
    "fill_exceptions": (jobs.fill_exceptions, fills.fill_exceptions),
    "exit_orders": (jobs.exit_orders, fills.exit_orders),
}


@pytest.mark.parametrize("name", WRITTEN)
def test_written_rows_equal_the_lazy_query(spark, data_root, name):
    data_dir = os.path.join(data_root, "odd")
    written, lazy = (query(spark, data_dir) for query in WRITTEN[name])
    assert written.columns == lazy.columns
    assert sorted(map(str, written.collect())) == sorted(map(str, lazy.collect()))


@pytest.mark.parametrize("name", WRITTEN)
def test_empty_tables_give_no_rows(spark, scratch, name):
    write_tables(scratch, [[]], [[]])
    for table in ("accounts", "order_intents"):
        write_table(scratch, table, [[]])
    assert WRITTEN[name][0](spark, scratch).count() == 0


def test_late_fill_and_ack_settle_earlier_results(spark, scratch):
    tomorrow = T0 + dt.timedelta(days=1)
    ups = [update(1, 7, "O1", price=100.0, ts=tomorrow), update(2, 7, "O2", price=199.0)]
    write_tables(scratch, [[ack(1, "O1")]], [ups])
    out = os.path.join(scratch, "out")
    first = jobs.run_fill_processing(spark, scratch, out)
    assert [r.update_id for r in spark.read.parquet(first["fill_exceptions"]).collect()] == [2]
    late_fill = [update(3, 7, "O1", price=101.0, ts=T0)]
    write_part("trade_updates", late_fill, os.path.join(scratch, "trade_updates.parquet", "part-100.parquet"))
    write_part("order_acks", [ack(2, "O2")], os.path.join(scratch, "order_acks.parquet", "part-100.parquet"))
    jobs.run_fill_processing(spark, scratch, out)
    risk, exceptions = (
        spark.read.parquet(jobs.latest_table(spark, out, "fill_processing", t)).collect()
        for t in ("risk_log", "fill_exceptions")
    )
    assert sorted((r.order_id, r.opened_at) for r in risk) == [("O1", T0), ("O2", T0 + dt.timedelta(minutes=2))]
    assert [(r.update_id, r.match_status) for r in exceptions] == [(1, "duplicate_fill")]


def test_rejected_intent_leaves_when_its_account_arrives(spark, scratch):
    write_tables(scratch, [[]], [[]])
    write_part("order_intents", [intent(4, 8, "MSFT", "buy", 98.0, 100.0)],
               os.path.join(scratch, "order_intents.parquet", "part-100.parquet"))
    out = os.path.join(scratch, "out")
    rejected = jobs.run_order_planning(spark, scratch, out)["rejected_intents"]
    assert [(r.intent_id, r.reject_reason) for r in spark.read.parquet(rejected).collect()] == [(4, "unknown_account")]
    write_part("accounts", [(8, "PA8", "USD", True, "10000", 2.0, 3.0)],
               os.path.join(scratch, "accounts.parquet", "part-100.parquet"))
    jobs.run_order_planning(spark, scratch, out)
    latest = jobs.latest_table(spark, out, "order_planning", "rejected_intents")
    assert jobs.sinks.read_table(spark, latest, "intent_id long").count() == 0
