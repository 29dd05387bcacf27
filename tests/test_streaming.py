"""Streams: equal to batch on in-order input, early fills, restarts without repeats."""

from __future__ import annotations

import datetime as dt
import os
import pathlib

from pyspark.sql import functions as F

from riskframe.operators import fills, planning
from riskframe.plans.pipeline import TradingData
from riskframe.streaming import jobs as streams
from riskframe.sources import sinks
from tests.rows import T0, ack, intent, update
from tests.table_files import write_part, write_tables


def data_files(folder: str) -> dict[str, int]:
    """When each table file under a folder was last changed; checkpoints are left out."""
    found = pathlib.Path(folder).rglob("*.parquet")
    return {str(p): p.stat().st_mtime_ns for p in found if p.is_file() and "checkpoint" not in p.parts}


def test_fill_before_its_pending_row_is_matched(spark, scratch):
    acks = [[ack(2, "O2")], [ack(1, "O1"), ack(3, "O3")]]
    ups = [[update(1, 7, "O1", price=100.5, ts=T0), update(2, 7, "O9", price=1.0)],
           [update(3, 7, "O2", price=199.0), update(4, 7, "O1", price=100.6),
            update(1, 7, "O1", price=100.5, ts=T0)]]
    write_tables(scratch, acks, ups)
    run = streams.StreamRun(os.path.join(scratch, "run"))
    streams.match_stream(spark, scratch, run, max_files_per_trigger=1)
    report = {r.update_id: r for r in streams.stream_fill_report(spark, run).collect()}
    assert {k: v.match_status for k, v in report.items()} == {
        1: "matched", 2: "unknown_order", 3: "matched", 4: "duplicate_fill"}
    assert report[1].fill_risk_percent == 2.5
    outbox = sinks.read_order_requests(spark, run.table("outbox"))
    assert sorted((r.intent_id, r.role) for r in outbox.collect()) == [
        (1, "exit_oco"), (1, "exit_stop"), (2, "exit_oco"), (2, "exit_stop")]


def test_restart_writes_no_duplicate_exits(spark, scratch):
    acks = [[ack(1, "O1"), ack(2, "O2")]]
    ups = [[update(1, 7, "O1", price=100.0)]]
    write_tables(scratch, acks, ups)
    run = streams.StreamRun(os.path.join(scratch, "run"))
    streams.match_stream(spark, scratch, run)
    first = spark.read.parquet(run.table("outbox")).count()
    streams.match_stream(spark, scratch, run)
    assert spark.read.parquet(run.table("outbox")).count() == first
    path = os.path.join(scratch, "trade_updates.parquet", "part-009.parquet")
    rows = [update(5, 7, "O2", price=199.0), update(6, 7, "O1", price=101.0), update(1, 7, "O1", price=100.0)]
    write_part("trade_updates", rows, path)
    streams.match_stream(spark, scratch, run)
    outbox = spark.read.parquet(run.table("outbox"))
    assert outbox.count() == outbox.select("intent_id", "role").distinct().count() == 4
    report = {r.update_id: r.match_status for r in streams.stream_fill_report(spark, run).collect()}
    assert report == {1: "matched", 5: "matched", 6: "duplicate_fill"}
    risk = spark.read.parquet(run.table("risk_log"))
    assert risk.count() == 2


def test_stream_matches_batch_on_whole_log(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    diffs = streams.reconcile_stream_matches(spark, data_dir)
    assert diffs.count() == 0


def test_reconciliation_plans_the_intents_once(spark, scratch, monkeypatch):
    write_tables(scratch, [[ack(1, "O1")]], [[update(1, 7, "O1", price=100.0)]])
    monkeypatch.setattr(streams, "ORDER_BLOCKS", 5)
    planned, plan_intents = [], planning.plan_intents
    monkeypatch.setattr(planning, "plan_intents", lambda *args: planned.append(args) or plan_intents(*args))
    assert streams.reconcile_stream_matches(spark, scratch).count() == 0
    assert len(planned) == 1


def test_orders_share_blocks_of_state(spark, data_root, scratch, monkeypatch):
    monkeypatch.setattr(streams, "ORDER_BLOCKS", 5)
    data_dir = os.path.join(data_root, "sf0.001")
    run = streams.StreamRun(os.path.join(scratch, "run"))
    streams.match_stream(spark, data_dir, run)
    assert spark.read.format("statestore").load(run.checkpoint).count() == 5
    columns = ["update_id", "account_id", "order_id", "match_status"]
    found = streams.stream_fill_report(spark, run).select(*columns).collect()
    expected = TradingData(spark, data_dir).classified.select(*columns).collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, expected))


def test_first_run_keeps_its_state_in_one_batch_and_few_partitions(spark, scratch):
    write_tables(scratch, [[ack(1, "O1")]], [[update(1, 7, "O1", price=100.0)]])
    run = streams.StreamRun(os.path.join(scratch, "run"))
    before, few = spark.conf.get("spark.sql.shuffle.partitions"), 2 * spark.sparkContext.defaultParallelism
    spark.conf.set("spark.sql.shuffle.partitions", str(few + 1))
    try:
        streams.match_stream(spark, scratch, run)
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(few + 1)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    state = spark.read.format("state-metadata").load(run.checkpoint).collect()
    assert {(r.numPartitions, r.maxBatchId) for r in state} == {(few, 0)}
    assert [r.match_status for r in streams.stream_fill_report(spark, run).collect()] == ["matched"]


def test_stream_risk_log_is_partitioned_by_opening_date(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    risk = streams.stream_risk_log(spark, data_dir)
    d = TradingData(spark, data_dir)
    assert risk.count() == d.matched.count()
    assert risk.filter(F.col("opened_date") != F.to_date("opened_at")).count() == 0
    expected = sorted(tuple(r) for r in fills.risk_records(d.matched).collect())
    assert sorted(tuple(r) for r in risk.collect()) == expected


def test_feed_and_status_streams_resume_after_restart(spark, scratch):
    first = [update(1, 7, "O1", event="new", ts=T0), update(2, 7, "O1", event="fill", price=100.0,
                                                          ts=T0 + dt.timedelta(hours=2))]
    write_tables(scratch, [[ack(1, "O1")]], [first])
    feed_run = streams.StreamRun(os.path.join(scratch, "feed"))
    status_run = streams.StreamRun(os.path.join(scratch, "status"))
    streams.update_feed_stream(spark, scratch, feed_run)
    streams.order_status_stream(spark, scratch, status_run)
    before = data_files(feed_run.root) | data_files(status_run.root)
    # a late cancel (older event time) and a redelivered fill arrive after the restart
    late = [update(3, 7, "O1", event="canceled", ts=T0 + dt.timedelta(hours=1)),
            update(2, 7, "O1", event="fill", price=100.0, ts=T0 + dt.timedelta(hours=2))]
    write_part("trade_updates", late, os.path.join(scratch, "trade_updates.parquet", "part-100.parquet"))
    streams.update_feed_stream(spark, scratch, feed_run)
    streams.order_status_stream(spark, scratch, status_run)
    after = data_files(feed_run.root) | data_files(status_run.root)
    assert before and before.items() <= after.items(), "a later batch changed files of an earlier one"
    feed = spark.read.parquet(feed_run.table("update_feed"))
    assert sorted(r.update_id for r in feed.collect()) == [1, 2, 3]
    (status,) = streams.read_order_status(spark, status_run).collect()
    assert (status.last_event, status.events, status.filled) == ("fill", 3, True)


def test_stream_reads_a_folder_table_by_uri(spark, data_root, scratch):
    acks = spark.read.parquet(os.path.join(data_root, "sf0.001", "order_acks.parquet"))
    acks.repartition(3).write.parquet(os.path.join(scratch, "order_acks.parquet"))
    plain = streams.stream_submission_errors(spark, scratch).collect()
    by_uri = streams.stream_submission_errors(spark, f"file://{scratch}").collect()
    assert plain and sorted(map(tuple, by_uri)) == sorted(map(tuple, plain))


def test_ack_read_before_its_plan_is_matched_after_a_restart(spark, scratch):
    acks = [[ack(1, "O1"), ack(9, "O9")]]
    write_tables(scratch, acks, [[update(1, 7, "O9", price=100.0), update(2, 7, "O1", price=100.0)]])
    run = streams.StreamRun(os.path.join(scratch, "run"))
    streams.match_stream(spark, scratch, run)
    assert {r.update_id: r.match_status for r in streams.stream_fill_report(spark, run).collect()} == {
        1: "unknown_order", 2: "matched"}
    late = [intent(9, 7, "MSFT", "buy", 98.0, 100.0)]
    write_part("order_intents", late, os.path.join(scratch, "order_intents.parquet", "part-100.parquet"))
    streams.match_stream(spark, scratch, run)
    report = {r.update_id: (r.intent_id, r.match_status) for r in streams.stream_fill_report(spark, run).collect()}
    assert report == {1: (9, "matched"), 2: (1, "matched")}


def test_plan_that_comes_last_is_matched_while_the_stream_runs(spark, scratch):
    write_tables(scratch, [[ack(1, "O1"), ack(9, "O9")]], [[update(1, 7, "O9", price=100.0), update(2, 7, "O1", price=100.0)]])
    run = streams.StreamRun(os.path.join(scratch, "run"))
    query = streams.match_stream(spark, scratch, run, available_now=False)
    try:
        query.processAllAvailable()
        late = [intent(9, 7, "MSFT", "buy", 98.0, 100.0)]
        write_part("order_intents", late, os.path.join(scratch, "order_intents.parquet", "part-100.parquet"))
        streams.add_accepted_plans(spark, scratch, run)
        query.processAllAvailable()
    finally:
        query.stop()
    matches = spark.read.parquet(run.table("fill_matches")).collect()
    assert sorted((r.update_id, r.intent_id, r.match_status) for r in matches) == [(1, 9, "matched"), (2, 1, "matched")]
    exits = sinks.read_order_requests(spark, run.table("outbox"))
    assert {r.intent_id for r in exits.collect()} == {1, 9}


def test_stream_exceptions_appear_once_with_holding_time(spark, scratch):
    ups = [update(1, 7, "O1", price=100.0), update(2, 7, "O1", price=101.0), update(3, 7, "O9", price=5.0),
           update(4, 7, "O2", price=None)]
    write_tables(scratch, [[ack(1, "O1"), ack(2, "O2")]], [ups])
    run = streams.StreamRun(os.path.join(scratch, "run"))
    streams.match_stream(spark, scratch, run)
    write_part("trade_updates", ups[1:], os.path.join(scratch, "trade_updates.parquet", "part-100.parquet"))
    streams.match_stream(spark, scratch, run)
    rows = streams.read_fill_exceptions(spark, run).collect()
    assert sorted((r.update_id, r.match_status) for r in rows) == [
        (2, "duplicate_fill"), (3, "unknown_order"), (4, "no_fill_price")]
    assert all(r.held_seconds >= 0 for r in rows)


def test_error_and_entry_streams_resume_after_restart(spark, scratch):
    # made-up tickets and broker errors
    failed = ack(1, None, '{"message": "no buying power"}')
    write_tables(scratch, [[failed, ack(2, "O2")]], [[]], tickets=[[(51, 7, "aapl buy 98 100")]])
    errors = streams.StreamRun(os.path.join(scratch, "errors"))
    entries = streams.StreamRun(os.path.join(scratch, "entries"))
    streams.submission_errors_stream(spark, scratch, errors)
    streams.order_entry_stream(spark, scratch, entries)
    more = [failed, ack(3, None, "timeout")]
    write_part("order_acks", more, os.path.join(scratch, "order_acks.parquet", "part-100.parquet"))
    tickets = [(51, 7, "aapl buy 98 100"), (52, 7, "tsla sell 205 200"), (53, 7, "nonsense")]
    write_part("ticket_lines", tickets, os.path.join(scratch, "ticket_lines.parquet", "part-100.parquet"))
    streams.submission_errors_stream(spark, scratch, errors)
    streams.order_entry_stream(spark, scratch, entries)
    written = spark.read.parquet(errors.table("submission_errors")).collect()
    assert sorted((r.intent_id, r.error_message) for r in written) == [(1, "no buying power"), (3, "timeout")]
    requests = sinks.read_order_requests(spark, entries.table("outbox")).collect()
    assert sorted((r.intent_id, r.symbol, r.side, r.qty) for r in requests) == [
        (51, "AAPL", "buy", 100), (52, "TSLA", "sell", 40)]
    assert [r.intent_id for r in spark.read.parquet(entries.table("quarantined_tickets")).collect()] == [53]
