"""Idempotent sinks and the jobs that write tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from riskframe.operators import fills
from riskframe.plans import fill_increments, jobs
from riskframe.plans.pipeline import TradingData
from riskframe.sources import sinks
from riskframe.sources.schemas import ORDER_REQUEST_COLUMNS
from riskframe.sources.tables import SNAPSHOT_KINDS, Tables, scan_snapshot
from tests.rows import T0, account, ack, frame, update
from tests.table_files import write_table, write_tables


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_by_key_replaces_and_keeps(spark, scratch):
    path = os.path.join(scratch, "t")
    first = spark.createDataFrame([(1, "a", 10), (2, "b", 10), (3, "c", 20)], "k long, v string, p long")
    sinks.merge_by_key(first, path, ["k"], ["p"])
    sinks.merge_by_key(first, path, ["k"], ["p"])
    assert spark.read.parquet(path).count() == 3
    update = spark.createDataFrame([(2, "B", 10), (4, "d", 30)], "k long, v string, p long")
    sinks.merge_by_key(update, path, ["k"], ["p"])
    got = _rows(spark.read.parquet(path).select("k", "v", "p"))
    assert got == [(1, "a", 10), (2, "B", 10), (3, "c", 20), (4, "d", 30)]


def test_merge_without_partition_columns(spark, scratch):
    path = os.path.join(scratch, "t")
    sinks.merge_by_key(spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string"), path, ["k"])
    sinks.merge_by_key(spark.createDataFrame([(2, "B"), (3, "c")], "k long, v string"), path, ["k"])
    assert _rows(spark.read.parquet(path).select("k", "v")) == [(1, "a"), (2, "B"), (3, "c")]


def test_insert_new_completes_a_half_written_batch(spark, scratch):
    path = os.path.join(scratch, "t")
    schema = "k long, v string, p long"
    rows = spark.createDataFrame([(1, "a", 10), (2, "b", 10), (2, "b", 10), (3, "c", None)], schema)
    sinks.insert_new(rows.limit(1), path, ["k"], ["p"])
    for _ in range(2):
        sinks.insert_new(rows, path, ["k"], ["p"])
        assert sorted(r.k for r in spark.read.parquet(path).collect()) == [1, 2, 3]
    sinks.insert_new(spark.createDataFrame([(1, "changed", 10), (4, "d", 20)], schema), path, ["k"], ["p"])
    sinks.insert_new(rows.limit(0), path, ["k"], ["p"])
    assert {r.k: r.v for r in spark.read.parquet(path).collect()} == {1: "a", 2: "b", 3: "c", 4: "d"}


def test_failed_write_keeps_old_rows(spark, scratch):
    path = os.path.join(scratch, "t")
    rows = spark.range(100).select(F.col("id").alias("k"), F.lit(10).alias("v"))
    sinks.merge_by_key(rows, path, ["k"])
    existing = spark.read.parquet(path)
    broken = existing.withColumn("v", F.when(F.col("k") == 99, F.raise_error(F.lit("lost")).cast("int")).otherwise(F.col("v")))
    with pytest.raises(Exception, match="lost"):
        sinks.write_partitions(broken, path, [sinks.KEY_BUCKET], "overwrite")
    sinks.merge_by_key(spark.createDataFrame([(100, 11)], "k long, v int"), path, ["k"])
    assert spark.read.parquet(path).count() == 101


def test_merge_keeps_rows_of_the_null_partition(spark, scratch):
    path = os.path.join(scratch, "t")
    schema = "k long, v string, p long"
    sinks.merge_by_key(spark.createDataFrame([(1, "a", None), (2, "b", None), (3, "c", 5)], schema), path, ["k"], ["p"])
    sinks.merge_by_key(spark.createDataFrame([(4, "d", None)], schema), path, ["k"], ["p"])
    assert sorted(r.k for r in spark.read.parquet(path).collect()) == [1, 2, 3, 4]


def test_outbox_rerun_adds_nothing(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.001")
    jobs.run_order_planning(spark, data_dir, scratch)
    jobs.run_fill_processing(spark, data_dir, scratch)
    outbox = os.path.join(scratch, "outbox")
    first = sinks.read_order_requests(spark, outbox).count()
    jobs.run_order_planning(spark, data_dir, scratch)
    paths = jobs.run_fill_processing(spark, data_dir, scratch)
    again = sinks.read_order_requests(spark, outbox)
    assert again.count() == first
    assert again.select("intent_id", "role").distinct().count() == first
    d = TradingData(spark, data_dir)
    from riskframe.operators import fills, planning

    expected = planning.entry_orders(d.stock_plans).unionByName(fills.exit_orders(d.matched))
    assert _rows(again) == _rows(expected.select(*ORDER_REQUEST_COLUMNS))
    risk = spark.read.parquet(paths["risk_log"])
    assert risk.count() == d.matched.count()
    assert any(name.startswith("opened_date=") for name in os.listdir(paths["risk_log"]))
    exceptions = spark.read.parquet(paths["fill_exceptions"])
    assert exceptions.filter(F.col("match_status") == "matched").count() == 0


def test_pending_book_in_increments_equals_unfilled(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "odd")
    d = TradingData(spark, data_dir)
    acks, ups = d.tables.order_acks, d.tables.trade_updates
    cut = "2031-04-15 00:00:00"
    book, consumed = os.path.join(scratch, "book"), os.path.join(scratch, "consumed")
    early_acks, late_acks = acks.filter(F.col("acked_at") < cut), acks.filter(F.col("acked_at") >= cut)
    early_ups, late_ups = ups.filter(F.col("event_ts") < cut), ups.filter(F.col("event_ts") >= cut)
    jobs.maintain_pending_book(spark, d.accepted_plans, early_acks, early_ups, book, consumed)
    jobs.maintain_pending_book(spark, d.accepted_plans, late_acks, late_ups, book, consumed)
    jobs.maintain_pending_book(spark, d.accepted_plans, late_acks, late_ups, book, consumed)
    got = _rows(jobs.read_pending_book(spark, book, consumed))
    from riskframe.operators import fills

    assert got == _rows(fills.pending_columns(d.unfilled))


def test_history_and_catalog_tables(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    history = jobs.update_history(spark, data_dir)
    assert history.count() == history.select("update_id").distinct().count()
    catalog = jobs.contract_catalog_table(spark, data_dir)
    assert catalog.count() == catalog.select("symbol").distinct().count()


def test_ticket_and_option_jobs_write_their_tables(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "odd")
    d = TradingData(spark, data_dir)
    from riskframe.operators import planning

    tickets = jobs.run_ticket_entry(spark, data_dir, scratch)
    quarantine = spark.read.parquet(tickets["quarantined_tickets"])
    assert quarantine.count() == planning.rejected(d.ticket_plans).count()
    assert quarantine.filter(F.col("reject_reason").isNull() | F.col("line").isNull()).count() == 0
    options = jobs.run_option_planning(spark, data_dir, scratch)
    unresolved = spark.read.parquet(options["unresolved_requests"])
    assert unresolved.count() == d.resolutions.filter(F.col("status") != "resolved").count()
    entries = planning.entry_orders(d.ticket_plans).unionByName(planning.entry_orders(d.option_plans))
    assert _rows(sinks.read_order_requests(spark, tickets["outbox"])) == _rows(entries)
    pending_path = os.path.join(scratch, "pending")
    jobs.record_pending_orders(spark, data_dir, pending_path)
    jobs.record_pending_orders(spark, data_dir, pending_path)
    assert spark.read.parquet(pending_path).count() == d.pending.count()


def test_merge_never_replaces_foreign_files(spark, scratch):
    import pytest

    folder = os.path.join(scratch, "not_a_table")
    os.makedirs(folder)
    keep = os.path.join(folder, "notes.txt")
    with open(keep, "w") as fh:
        fh.write("made up for the test\n")
    rows = spark.createDataFrame([(1, "a")], "k long, v string")
    with pytest.raises(Exception):
        sinks.merge_by_key(rows, folder, ["k"])
    assert os.path.exists(keep)


def test_merge_reads_only_touched_partitions(spark, scratch):
    from riskframe.sources.sinks import _touched_partitions

    path = os.path.join(scratch, "t")
    table = spark.range(0, 1000).selectExpr("id AS k", "id % 10 AS p", "'x' AS v")
    sinks.merge_by_key(table, path, ["k"], ["p"])
    batch = spark.createDataFrame([(3, 3, "y")], "k long, p long, v string")
    kept = _touched_partitions(spark.read.schema(batch.schema).parquet(path), batch, ["p"])
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(p" in plan or "PartitionFilters: [(p" in plan
    assert kept.count() == 100


def _requests(spark, rows):
    schema = (
        "account_id long, intent_id long, role string, symbol string, side string, qty long, type string, "
        "order_class string, time_in_force string, limit_price double, stop_price double"
    )
    return spark.createDataFrame([(7, i, role, "X", "buy", qty, "market", None, "gtc", None, None) for i, role, qty in rows], schema)


def test_outbox_appends_and_withdraws(spark, scratch):
    path = os.path.join(scratch, "outbox")
    standing = lambda: sorted((r.intent_id, r.role, r.qty) for r in sinks.read_order_requests(spark, path).collect())
    files = lambda: {f: os.stat(f).st_mtime_ns for d, _, names in os.walk(path) for f in (os.path.join(d, n) for n in names) if f.endswith(".parquet")}
    assert standing() == []
    sinks.write_order_requests(_requests(spark, [(1, "entry", 5), (2, "entry", 6), (1, "exit_stop", 5)]), path)
    before = files()
    earlier = sinks.read_order_requests(spark, path).filter("role = 'entry'")
    sinks.write_order_requests(_requests(spark, [(2, "entry", 8), (3, "entry", 1)]), path, replaces=earlier)
    assert standing() == [(1, "exit_stop", 5), (2, "entry", 8), (3, "entry", 1)]
    assert before.items() <= files().items()  # nothing written earlier has changed
    sinks.write_order_requests(_requests(spark, [(1, "entry", 4)]), path)
    assert standing() == [(1, "entry", 4), (1, "exit_stop", 5), (2, "entry", 8), (3, "entry", 1)]


def test_rejected_plan_loses_its_entry_request(spark, scratch):
    write_tables(scratch, [[]], [[]])
    paths = jobs.run_order_planning(spark, scratch, scratch)
    assert {r.intent_id for r in sinks.read_order_requests(spark, paths["outbox"]).collect()} == {1, 2, 3}
    write_table(scratch, "accounts", [[account(7, "0", 2.0, 3.0)]])  # nothing left to risk
    spark.catalog.refreshByPath(scratch)
    jobs.run_order_planning(spark, scratch, scratch)
    assert sinks.read_order_requests(spark, paths["outbox"]).isEmpty()


def test_fills_in_increments_equal_one_run(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "odd")
    d = TradingData(spark, data_dir)
    acks, ups, plans = d.tables.order_acks, d.tables.trade_updates, d.accepted_plans
    cut = "2031-04-15 00:00:00"
    late_acks, late_ups = F.col("acked_at") >= cut, F.col("event_ts") >= cut
    for some_acks, some_ups in [(~late_acks, late_ups), (late_acks, ~late_ups), (late_acks, late_ups)]:
        fill_increments.add_fills(spark, plans, acks.filter(some_acks), ups.filter(some_ups), scratch)
    full = fills.fill_report(d.classified)
    assert _rows(fills.fill_report(fill_increments.read_matches(spark, scratch))) == _rows(full)
    assert _rows(fill_increments.read_risk_log(spark, scratch)) == _rows(fills.risk_records(d.matched))
    assert fill_increments.read_exceptions(spark, scratch).count() == full.filter("match_status <> 'matched'").count()
    assert _rows(sinks.read_order_requests(spark, os.path.join(scratch, "outbox"))) == _rows(fills.exit_orders(d.matched))


def test_new_fill_concerns_its_own_order_only(spark, scratch):
    acks = [ack(1, "O1"), ack(2, "O2")]
    write_tables(scratch, [acks], [[update(2, 7, "O1", price=101.0, ts=T0 + dt.timedelta(hours=1)), update(3, 7, "O2", price=199.0)]])
    d, out = TradingData(spark, scratch), os.path.join(scratch, "out")
    fill_increments.add_fills(spark, d.accepted_plans, d.tables.order_acks, d.tables.trade_updates, out)
    log = os.path.join(out, "fill_matches")
    first = spark.read.parquet(log).count()
    # An earlier fill of the first order arrives late, and takes the match.
    late = frame(spark, "trade_updates", [update(1, 7, "O1", price=100.0, ts=T0)])
    fill_increments.add_fills(spark, d.accepted_plans, d.tables.order_acks.limit(0), late, out)
    newest = spark.read.parquet(log).orderBy(F.desc("written_at")).limit(spark.read.parquet(log).count() - first).collect()
    assert sorted((r.update_id, r.order_id, r.match_status) for r in newest) == [(1, "O1", "matched"), (2, "O1", "duplicate_fill")]
    assert {r.update_id: r.match_status for r in fill_increments.read_matches(spark, out).collect()} == {
        1: "matched", 2: "duplicate_fill", 3: "matched"}


def test_tables_read_snapshots_with_their_types(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    tables = Tables(spark, data_dir)
    for kind in SNAPSHOT_KINDS:
        assert getattr(tables, kind).schema == scan_snapshot(spark, kind, tables.table_path(kind)).schema
    assert dict(tables.positions.dtypes)["qty"] == "double"
    with pytest.raises(ValueError):
        scan_snapshot(spark, "orders", data_dir)
