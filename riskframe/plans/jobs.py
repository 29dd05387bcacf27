"""End-to-end jobs that write tables: plans, outbox, pending book, risk log.

Tables that grow (the pending book, the catalog) are merged by key
(``riskframe.sources.sinks``), so a rerun replaces rows instead of repeating them. The outbox
is a log of requests and withdrawals, of which the newest counts.
Tables that a job recomputes in full go to a new folder for each run. Jobs that feed
several outputs from one result write that result once and read it back, so the
outputs never recompute (or disagree about) the shared work.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.numeric import utc_date
from riskframe.operators import chains, exits, fills, planning, trades, updates
from riskframe.plans.pipeline import TradingData
from riskframe.session import fresh_work_dir
from riskframe.sources import sinks
from riskframe.sources.schemas import (
    OPTION_CONTRACTS,
    ORDER_REQUEST_COLUMNS,
    ORDER_REQUEST_SCHEMA,
    PENDING_COLUMNS,
    PLAN_COLUMNS,
)
from riskframe.sources.tables import Tables

ORDER_KEY = ["account_id", "order_id"]
EXCEPTION_COLUMNS = ["update_id", *ORDER_KEY, "symbol", "event_ts", "fill_price", "match_status"]
PENDING_SCHEMA = (
    "account_id long, order_id string, intent_id long, symbol string, side string, qty long, "
    "stop_loss_price double, take_profit_price double, is_options boolean, account_value double"
)
FINISHED_RUNS = "finished_runs"


def _plan_block(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "intent_block",
        F.floor(F.col("intent_id") / F.lit(sinks.INTENT_BLOCK_SIZE)).cast("long"),
    )


@dataclass
class JobRun:
    """One run of a job: a new folder for the tables that it recomputes in full.

    Readers find a run only after ``finish``, so a failed run leaves the results of
    the one before in place, and no row outlives the data that it came from.
    """

    spark: SparkSession
    out_dir: str
    job: str

    def __post_init__(self):
        self.name = uuid.uuid4().hex
        self.paths = _paths(self.out_dir, "outbox")

    def write(self, rows: DataFrame, table: str, partition_by: str) -> DataFrame:
        """Write one table of the run and read it back."""
        path = self.paths[table] = os.path.join(self.out_dir, self.job, self.name, table)
        sinks.write_partitions(rows, path, [partition_by], "errorifexists")
        return sinks.read_table(self.spark, path, rows.schema)

    def finish(self) -> dict[str, str]:
        """Make this run the one that readers see; return where its tables are."""
        row = self.spark.createDataFrame([(self.job, self.name)], "job string, run string")
        done = row.withColumn("finished_at", F.current_timestamp())
        done.coalesce(1).write.mode("append").parquet(os.path.join(self.out_dir, FINISHED_RUNS))
        return self.paths


def latest_table(spark: SparkSession, out_dir: str, job: str, table: str) -> str:
    """The folder of ``table`` as the last finished run of ``job`` wrote it."""
    runs = spark.read.parquet(os.path.join(out_dir, FINISHED_RUNS)).filter(F.col("job") == job)
    run = runs.agg(F.max_by("run", "finished_at")).first()[0]
    if run is None:
        raise LookupError(f"no finished run of {job} under {out_dir}")
    return os.path.join(out_dir, job, run, table)


def _write_entries(run: JobRun, plans: DataFrame) -> None:
    """Request an entry for each accepted plan, and withdraw those of plans that are rejected by now."""
    standing = sinks.read_order_requests(run.spark, run.paths["outbox"]).filter(F.col("role") == "entry")
    planned_again = standing.join(plans.select("intent_id"), "intent_id", "left_semi")
    sinks.write_order_requests(planning.entry_orders(plans), run.paths["outbox"], replaces=planned_again)


def run_order_planning(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Plan every trade idea; write plans, rejected intents and entry requests.

    The run writes ``plans`` and ``rejected_intents`` (both by intent block); entry
    requests are added to the shared ``outbox``.
    """
    run = JobRun(spark, out_dir, "order_planning")
    plans = run.write(_plan_block(TradingData(spark, data_dir).stock_plans), "plans", "intent_block")
    rejects = planning.rejected(plans).select(*PLAN_COLUMNS[:7], "reject_reason")
    run.write(_plan_block(rejects), "rejected_intents", "intent_block")
    _write_entries(run, plans)
    return run.finish()


def run_ticket_entry(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Parse and plan tickets; quarantine bad ones with a reason; write entries."""
    d = TradingData(spark, data_dir)
    run = JobRun(spark, out_dir, "ticket_entry")
    plans = run.write(_plan_block(d.ticket_plans), "ticket_plans", "intent_block")
    bad = planning.rejected(plans).select("intent_id", "account_id", "reject_reason")
    lines = d.tables.ticket_lines.select("intent_id", "line").dropDuplicates(["intent_id"])
    run.write(_plan_block(bad.join(lines, "intent_id", "left")), "quarantined_tickets", "intent_block")
    _write_entries(run, plans)
    return run.finish()


def run_option_planning(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Resolve chain requests, plan option buys, write plans, unresolved requests, entries."""
    d = TradingData(spark, data_dir)
    run = JobRun(spark, out_dir, "option_planning")
    # Requests are resolved once: the plans and the unresolved requests both start from this table.
    d.strike_choices = run.write(d.strike_choices, "strike_choices", "expiration_date")
    plans = run.write(_plan_block(d.option_plans), "option_plans", "intent_block")
    unresolved = d.resolutions.filter(F.col("status") != "resolved").select(
        F.col("request_id").alias("intent_id"), "account_id", "status", "expiration_date",
        "strike_price",
    )
    run.write(_plan_block(unresolved), "unresolved_requests", "intent_block")
    _write_entries(run, plans)
    return run.finish()


def write_contract_catalog(spark: SparkSession, contracts_path: str, out_path: str) -> None:
    """Load all listing pages under ``contracts_path`` and merge the catalog by expiry.

    The expiry is part of a contract symbol, so a symbol never changes partition;
    loading the same pages again leaves the catalog as it was.
    """
    contracts = spark.read.schema(OPTION_CONTRACTS).parquet(contracts_path)
    catalog = chains.contract_catalog(contracts)
    sinks.merge_by_key(catalog, out_path, ["symbol"], ["expiration_date"])


def write_update_history(updates_df: DataFrame, out_path: str) -> None:
    """Add updates that the history table lacks, by UTC event date."""
    history = updates.with_event_date(updates.clean_trade_updates(updates_df))
    sinks.insert_new(history, out_path, ["update_id"], ["event_date"])


def record_pending_orders(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write the pending-order book keyed by account and order id."""
    pending = fills.pending_columns(TradingData(spark, data_dir).pending)
    sinks.merge_by_key(pending, out_path, ORDER_KEY)


def run_fill_processing(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Match opening fills; write the match table, risk log, exits and exceptions.

    The classified fills are written once (``fill_matches``) and the other outputs are
    read from that table. A late fill or acknowledgement can change earlier matches,
    so each run writes the risk log and the exceptions anew.
    """
    d = TradingData(spark, data_dir)
    run = JobRun(spark, out_dir, "fill_processing")
    classified = d.classified.withColumn("event_date", utc_date(F.col("event_ts")))
    stored = run.write(classified, "fill_matches", "event_date")
    matched = fills.matched(stored)
    run.write(fills.risk_records(matched, d.multiplier), "risk_log", "opened_date")
    unmatched = stored.filter(F.col("match_status") != "matched")
    run.write(unmatched.select(*EXCEPTION_COLUMNS, "event_date"), "fill_exceptions", "event_date")
    standing = sinks.read_order_requests(spark, run.paths["outbox"]).filter(F.col("role").isin(*fills.EXIT_ROLES))
    sinks.write_order_requests(fills.exit_orders(matched), run.paths["outbox"], replaces=standing)
    return run.finish()


def maintain_pending_book(
    spark: SparkSession,
    accepted_plans: DataFrame,
    acks: DataFrame,
    updates_df: DataFrame,
    book_path: str,
    consumed_path: str,
) -> None:
    """Apply one increment of acks and updates to the pending-order book.

    New acknowledged plans are upserted. Orders with a priced opening fill go to a
    table of consumed keys, which readers leave out of the book. So an increment
    only writes what is new, and the result does not depend on how the input is
    cut into increments, even where a fill precedes its acknowledgement.
    Rerunning an increment changes nothing.
    """
    new_pending = fills.pending_columns(fills.pending_orders(accepted_plans, acks))
    priced = fills.opening_fills(updates_df).filter(F.col("fill_price").isNotNull())
    # Consumed keys are a deletion set partitioned by fill date, so an increment
    # reads only its own dates; a key seen on two dates is harmless there.
    consumed_now = priced.select(*ORDER_KEY, utc_date(F.col("event_ts")).alias("fill_date"))
    sinks.insert_new(consumed_now, consumed_path, [*ORDER_KEY, "fill_date"], ["fill_date"])
    sinks.merge_by_key(new_pending, book_path, ORDER_KEY)


def read_pending_book(spark: SparkSession, book_path: str, consumed_path: str) -> DataFrame:
    """Pending orders that no opening fill has consumed."""
    consumed = sinks.read_table(spark, consumed_path, "account_id long, order_id string, fill_date date")
    book = sinks.read_table(spark, book_path, PENDING_SCHEMA)
    return book.join(consumed, ORDER_KEY, "left_anti").select(*PENDING_COLUMNS)


def _paths(out_dir: str, *names: str) -> dict[str, str]:
    return {n: os.path.join(out_dir, n) for n in names}


# ---- queries answered from written tables ---------------------------------


def pending_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pending-book maintenance over all inputs and return the book."""
    d = TradingData(spark, data_dir)
    work = fresh_work_dir(spark, "pending-book")
    book, consumed = os.path.join(work, "book"), os.path.join(work, "consumed")
    maintain_pending_book(spark, d.accepted_plans, d.tables.order_acks, d.tables.trade_updates,
                          book, consumed)
    return read_pending_book(spark, book, consumed)


def order_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run order planning and return the plans that it wrote."""
    d, out = TradingData(spark, data_dir), fresh_work_dir(spark, "order-plans")
    paths = run_order_planning(spark, data_dir, out)
    return sinks.read_table(spark, paths["plans"], d.stock_plans.schema).select(*PLAN_COLUMNS)


def option_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run option planning and return the plans that it wrote."""
    d, out = TradingData(spark, data_dir), fresh_work_dir(spark, "option-plans")
    path = run_option_planning(spark, data_dir, out)["option_plans"]
    return sinks.read_table(spark, path, d.option_plans.schema).select(*PLAN_COLUMNS)


def option_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run option planning and return the entry requests in its outbox."""
    paths = run_option_planning(spark, data_dir, fresh_work_dir(spark, "option-entries"))
    return sinks.read_order_requests(spark, paths["outbox"])


def ticket_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ticket entry and return the entry requests in its outbox."""
    paths = run_ticket_entry(spark, data_dir, fresh_work_dir(spark, "ticket-entries"))
    return sinks.read_order_requests(spark, paths["outbox"])


def pending_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the table of acknowledged plans by broker order id and return it."""
    out = os.path.join(fresh_work_dir(spark, "pending-orders"), "pending_orders")
    record_pending_orders(spark, data_dir, out)
    return sinks.read_table(spark, out, PENDING_SCHEMA).select(*PENDING_COLUMNS)


def processed_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run fill processing and return every opening fill with its status and risk."""
    d, out = TradingData(spark, data_dir), fresh_work_dir(spark, "processed-fills")
    path = run_fill_processing(spark, data_dir, out)["fill_matches"]
    return fills.fill_report(sinks.read_table(spark, path, d.classified.schema), d.multiplier)


def fill_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the opening fills that got no exits, by date, and return them."""
    run = JobRun(spark, fresh_work_dir(spark, "fill-exceptions"), "fill_exceptions")
    unmatched = TradingData(spark, data_dir).classified.filter(F.col("match_status") != "matched")
    dated = unmatched.select(*EXCEPTION_COLUMNS, utc_date(F.col("event_ts")).alias("event_date"))
    return run.write(dated, "fill_exceptions", "event_date").select(*EXCEPTION_COLUMNS)


def exit_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the protective exits of all newly opened positions to an outbox and return them."""
    outbox = os.path.join(fresh_work_dir(spark, "exit-orders"), "outbox")
    sinks.write_order_requests(fills.exit_orders(TradingData(spark, data_dir).matched), outbox)
    return sinks.read_order_requests(spark, outbox)


def _accepted_and_matched(spark: SparkSession, data_dir: str, work: str) -> tuple[DataFrame, DataFrame]:
    """The accepted plans of all three sources, written once, and the fills matched to their orders."""
    d, plans = TradingData(spark, data_dir), os.path.join(work, "accepted_plans")
    d.accepted_plans.write.parquet(plans)
    accepted = spark.read.schema(d.accepted_plans.schema).parquet(plans)
    pending = fills.pending_orders(accepted, d.tables.order_acks)
    return accepted, fills.matched(fills.match_fills(d.opening_fills, pending))


def _fill_outbox(accepted: DataFrame, matched: DataFrame, outbox: str) -> DataFrame:
    """Write the entries of accepted plans and the exits of matched fills, and return what the outbox holds."""
    requests = planning.entry_orders(accepted).unionByName(fills.exit_orders(matched))
    sinks.write_order_requests(requests, outbox)
    return sinks.read_order_requests(accepted.sparkSession, outbox)


def order_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every entry and exit request into a fresh outbox and return it.

    The accepted plans of the three sources (stock intents, tickets, option
    requests) are written once; entries and exits both start from that table.
    """
    work = fresh_work_dir(spark, "outbox")
    return _fill_outbox(*_accepted_and_matched(spark, data_dir, work), os.path.join(work, "outbox"))


def contract_catalog_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the contract catalog partitioned by expiry and return it."""
    out = os.path.join(fresh_work_dir(spark, "catalog"), "contract_catalog")
    write_contract_catalog(spark, Tables(spark, data_dir).table_path("option_contracts"), out)
    cols = ["symbol", "first_seq", "listings", "underlying_symbol", "type", "expiration_date",
            "strike_price"]
    return spark.read.parquet(out).select(*cols)


def update_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated update history by event date and return it."""
    out = os.path.join(fresh_work_dir(spark, "history"), "trade_updates")
    write_update_history(Tables(spark, data_dir).trade_updates, out)
    return spark.read.parquet(out).select("update_id", "account_id", "event_ts", "event", "order")


def open_exit_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the exits that the outbox holds cover each matched order's filled quantity.

    The matched fills are written once: the outbox gets its exits from them, and is checked against them.
    """
    work = fresh_work_dir(spark, "exit-coverage")
    accepted, found = _accepted_and_matched(spark, data_dir, work)
    path = os.path.join(work, "matched_fills")
    found.write.parquet(path)
    matched = spark.read.schema(found.schema).parquet(path)
    return trades.exit_coverage(matched, _fill_outbox(accepted, matched, os.path.join(work, "outbox")))


def split_outbox(outbox: DataFrame, accounts: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the requests of paper and of live accounts to two outboxes.

    Accounts that are missing or not marked as paper count as live. Each run writes both
    anew, so an account that changes its session leaves nothing in its former outbox.
    """
    run = JobRun(outbox.sparkSession, out_dir, "sessions")
    owners = accounts.select("account_id", "account_nr", "is_paper")
    # Both tables come from one reading of the outbox.
    requests = _plan_block(outbox.join(owners, "account_id", "left")).persist(StorageLevel.MEMORY_AND_DISK)
    is_paper = F.coalesce("is_paper", F.lit(False))
    try:
        for name, rows in (("paper_outbox", requests.filter(is_paper)), ("live_outbox", requests.filter(~is_paper))):
            run.write(rows.drop("is_paper"), name, sinks.OUTBOX_BLOCK)
    finally:
        requests.unpersist()
    return run.finish()


def paper_live_outboxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the outbox into a paper and a live one, and return both with their session."""
    outbox = order_outbox(spark, data_dir)
    paths = split_outbox(outbox, Tables(spark, data_dir).accounts, fresh_work_dir(spark, "sessions"))
    schema = outbox.withColumn("account_nr", F.lit(None).cast("string")).schema
    paper, live = (
        sinks.read_table(spark, paths[f"{session}_outbox"], schema).withColumn("session", F.lit(session))
        for session in ("paper", "live")
    )
    return paper.unionByName(live).select("session", "account_nr", *ORDER_REQUEST_COLUMNS)


def write_stop_renewals(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write the next day's stops for option positions still open, once per intent.

    The date is that of the latest update. Expired contracts need no stop. Each run writes
    its stops anew, so a position that closes later on the same date has none.
    """
    d = TradingData(spark, data_dir)
    updates_df = d.tables.trade_updates
    today = updates_df.agg(utc_date(F.max("event_ts"))).first()[0]
    still_open = trades.trade_results(updates_df).select(
        F.col("account_id").alias("open_account"), F.col("order_id").alias("open_order"),
        F.floor(F.col("qty") - F.col("closed_qty")).cast("long").alias("open_qty"),
    ).filter(F.col("open_qty") >= 1)
    # Matched orders have no null key. A plain equality would have Spark filter null keys from one part of the
    # results' plan only, and then compute the steps twice that its parts share.
    same_order = F.col("account_id").eqNullSafe(F.col("open_account")) & F.col("order_id").eqNullSafe(F.col("open_order"))
    expired = chains.contract_catalog(d.tables.option_contracts).filter(F.col("expiration_date") <= F.lit(today))
    # Only options get renewals, so fills needn't be matched to orders of stocks.
    d.pending = d.pending.filter("is_options")
    held = (
        d.matched.filter("is_options")
        .join(still_open, same_order)
        .join(expired.select(F.col("symbol").alias("plan_symbol")), "plan_symbol", "left_anti")
        .withColumn("qty", F.col("open_qty"))
    )
    renewals = fills.option_exits(held).withColumn("role", F.lit("exit_renewal"))
    dated = renewals.withColumn("as_of_date", F.lit(today).cast("date"))
    run = JobRun(spark, out_dir, "stop_renewals")
    run.write(dated.dropDuplicates(["intent_id"]), "stop_renewals", "as_of_date")
    return run.finish()


def renew_option_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the renewed stops of open option positions and return them."""
    paths = write_stop_renewals(spark, data_dir, fresh_work_dir(spark, "renewals"))
    schema = f"{ORDER_REQUEST_SCHEMA}, as_of_date date"
    return sinks.read_table(spark, paths["stop_renewals"], schema).select("as_of_date", *ORDER_REQUEST_COLUMNS)


CANCEL_COLUMNS = ["account_id", "order_id", "cancel_order_id", "symbol", "side", "qty", "log_qty", "broker_qty"]
CANCEL_SCHEMA = (
    "account_id long, order_id string, cancel_order_id string, symbol string, side string, qty double, log_qty double, broker_qty double"
)


def write_cancel_requests(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Append a request for each order to cancel, unless it has one from an earlier run."""
    t = Tables(spark, data_dir)
    followed = exits.follow_replacements(t.trade_updates, t.order_replacements)
    orphaned = exits.orphaned_exits(followed, trades.holdings(t.trade_updates, t.positions))
    asked = sinks.read_table(spark, out_path, CANCEL_SCHEMA).select("account_id", "cancel_order_id")
    orphaned.join(asked, ["account_id", "cancel_order_id"], "left_anti").select(*CANCEL_COLUMNS).write.mode("append").parquet(out_path)


def cancel_orphaned_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cancel requests for exits that outlived their position, and return them."""
    out = os.path.join(fresh_work_dir(spark, "cancels"), "cancel_requests")
    write_cancel_requests(spark, data_dir, out)
    return sinks.read_table(spark, out, CANCEL_SCHEMA)
