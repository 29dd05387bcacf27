"""Structured Streaming jobs over the update, ack and ticket streams.

Every job writes through ``foreachBatch`` into idempotent sinks and keeps its
progress in a checkpoint, so a restart resumes from the last committed
micro-batch and a replayed batch adds no copies. No batch rewrites the files of
an earlier one. Stateless transformations are the batch operators themselves.

The ``stream_*`` query functions run a job to completion over the input
available now (``trigger(availableNow=True)``) and return its output table.
"""

from __future__ import annotations

import os
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from riskframe.functions.numeric import utc_date
from riskframe.operators import fills, planning, reports, updates
from riskframe.plans.pipeline import TradingData
from riskframe.session import fresh_work_dir
from riskframe.sources import sinks
from riskframe.sources.tickets import ingest_tickets
from riskframe.streaming import match_state
from riskframe.streaming.sources import INGESTED_AT, read_stream, stamp_ingestion

DEFAULT_LATENESS = "7 days"
ORDER_KEY = ["account_id", "order_id"]
# Blocks of orders that the fill stream keeps its state in. More of them make large batches slower, fewer
# make each batch rewrite more state. A checkpoint holds for one number only.
ORDER_BLOCKS = 8192
# Partitions of state for each core. Every partition writes its own files in every batch, which costs
# more than the rows in them when there are many. A checkpoint keeps the number that it began with.
STATE_PARTITIONS_PER_CORE = 2
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
IDLE_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"
STATUS_SCHEMA = (
    "account_id long, order_id string, last_event string, last_status string, last_event_ts timestamp, "
    "events long, filled boolean"
)
EXCEPTION_SCHEMA = (
    "update_id long, account_id long, order_id string, symbol string, event_ts timestamp, "
    "fill_price double, match_status string, held_seconds double"
)


@dataclass
class StreamRun:
    """Where a streaming job keeps its checkpoint and output tables."""

    root: str

    @property
    def checkpoint(self) -> str:
        return os.path.join(self.root, "checkpoint")

    def table(self, name: str) -> str:
        return os.path.join(self.root, name)


@contextmanager
def _stream_settings(spark: SparkSession, idle_batches: bool):
    """Settings for streams started in here, which keep them; the session gets its own back.

    State is in a few partitions for each core, or in fewer if the session says so. Without
    ``idle_batches``, no batch runs only to look for state that has expired.
    """
    before = {key: spark.conf.get(key) for key in (SHUFFLE_PARTITIONS, IDLE_BATCHES)}
    most = STATE_PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism
    spark.conf.set(SHUFFLE_PARTITIONS, str(min(int(before[SHUFFLE_PARTITIONS]), most)))
    if not idle_batches:
        spark.conf.set(IDLE_BATCHES, "false")
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def _run(df: DataFrame, run: StreamRun, sink, available_now: bool = True, idle_batches: bool = True):
    writer = df.writeStream.foreachBatch(sink).option("checkpointLocation", run.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    with _stream_settings(df.sparkSession, idle_batches):
        query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# ---- stateless streams -----------------------------------------------------


def update_feed_stream(spark, data_dir, run: StreamRun, max_files_per_trigger=None, available_now=True):
    """Flatten the update stream into the feed table, one row per update id."""
    source = read_stream(spark, data_dir, "trade_updates", max_files_per_trigger)
    feed = updates.with_event_date(updates.update_feed(source))

    def sink(batch: DataFrame, batch_id: int) -> None:
        sinks.insert_new(batch, run.table("update_feed"), ["update_id"], ["event_date"])

    return _run(feed, run, sink, available_now)


def submission_errors_stream(spark, data_dir, run: StreamRun, max_files_per_trigger=None,
                             available_now=True):
    """Report failed submissions as acks arrive.

    Redelivered acks collapse at the sink, so the stream itself keeps no state.
    """
    source = read_stream(spark, data_dir, "order_acks", max_files_per_trigger)
    errors = reports.failed_submissions(source).withColumn("acked_date", utc_date(F.col("acked_at")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        sinks.insert_new(batch, run.table("submission_errors"), ["intent_id"], ["acked_date"])

    return _run(errors, run, sink, available_now)


def order_entry_stream(spark, data_dir, run: StreamRun, max_files_per_trigger=None,
                       available_now=True):
    """Plan streamed tickets against the static account table; quarantine rejects."""
    budgets = planning.risk_budgets(TradingData(spark, data_dir).tables.accounts)
    tickets = ingest_tickets(read_stream(spark, data_dir, "ticket_lines", max_files_per_trigger))
    planned = planning.plan_intents(tickets, budgets)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        block = F.floor(F.col("intent_id") / F.lit(sinks.INTENT_BLOCK_SIZE)).alias(sinks.OUTBOX_BLOCK)
        rejects = planning.rejected(batch).select("intent_id", "account_id", "reject_reason", block)
        sinks.insert_new(rejects, run.table("quarantined_tickets"), ["intent_id"], [sinks.OUTBOX_BLOCK])
        sinks.write_order_requests(planning.entry_orders(batch), run.table("outbox"))
        batch.unpersist()

    return _run(planned, run, sink, available_now)


def order_status_stream(spark, data_dir, run: StreamRun, lateness: str = DEFAULT_LATENESS,
                        max_files_per_trigger=None, available_now=True):
    """Keep each order's latest state; late rows never overwrite newer state.

    Redelivered updates are dropped within ``lateness`` of their first arrival
    (ingestion time), then a streaming aggregation keeps one running record
    per order. Each batch appends the records that it changed; ``read_order_status``
    takes the latest of each order.
    """
    source = stamp_ingestion(read_stream(spark, data_dir, "trade_updates", max_files_per_trigger))
    distinct = source.withWatermark(INGESTED_AT, lateness).dropDuplicatesWithinWatermark(
        ["update_id"]
    )
    keyed = distinct.select(
        "account_id",
        F.col("order.id").alias("order_id"),
        "update_id",
        "event_ts",
        "event",
        F.col("order.status").alias("status"),
    )
    last = F.max_by(F.struct("event", "status", "event_ts"), F.struct("event_ts", "update_id"))
    status = keyed.groupBy(*ORDER_KEY).agg(
        last.alias("_last"),
        F.count(F.lit(1)).alias("events"),
        F.bool_or(F.col("event") == "fill").alias("filled"),
    ).select(
        *ORDER_KEY,
        F.col("_last.event").alias("last_event"),
        F.col("_last.status").alias("last_status"),
        F.col("_last.event_ts").alias("last_event_ts"),
        "events",
        "filled",
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(run.table("order_status"))

    writer = (
        status.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", run.checkpoint)
    )
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def read_order_status(spark: SparkSession, run: StreamRun) -> DataFrame:
    """The latest state of every order that a run has seen.

    An order's count of events only grows, so its latest record has the highest count. Records
    that a replayed batch wrote again are equal.
    """
    records = sinks.read_table(spark, run.table("order_status"), STATUS_SCHEMA)
    latest = records.groupBy(*ORDER_KEY).agg(F.max_by(F.struct(*updates.STATUS_COLUMNS), "events").alias("latest"))
    return latest.select("latest.*")


# ---- fill matching -----------------------------------------------------------


def _plan_attrs():
    return [
        F.col("symbol").alias("plan_symbol"),
        F.col("side").alias("plan_side"),
        "qty",
        "stop_loss_price",
        "take_profit_price",
        "is_options",
        "account_value",
        "entry_price",
        "risk_percent",
    ]


def _pending_events(spark, data_dir, run: StreamRun, plan_schema, max_files_per_trigger):
    """Acknowledged plans, as soon as both the plan and its acknowledgement have arrived.

    Either can come first, by any amount of time, so the join keeps the ids of both.
    """
    acks = read_stream(spark, data_dir, "order_acks", max_files_per_trigger)
    ok = acks.filter(F.col("order_id").isNotNull()).select("intent_id", "order_id")
    plans = spark.readStream.schema(plan_schema).parquet(run.table("accepted_plans"))
    keyed = ok.join(plans.select("intent_id", "account_id"), "intent_id", "inner")
    return stamp_ingestion(keyed).select(
        *ORDER_KEY,
        F.lit("pending").alias("kind"),
        # Unused, but not null: pandas would turn a column of ids with nulls into doubles.
        F.lit(-1).cast("long").alias("update_id"),
        F.lit(None).cast("string").alias("symbol"),
        F.lit(-1).cast("long").alias("event_ts_us"),
        F.lit(None).cast("double").alias("fill_price"),
        "intent_id",
        INGESTED_AT,
    )


def _fill_events(spark, data_dir, max_files_per_trigger):
    source = read_stream(spark, data_dir, "trade_updates", max_files_per_trigger)
    opening = source.filter(
        (F.col("event") == "fill") & F.col("order.position_intent").isin(*fills.OPENING_INTENTS)
    )
    return stamp_ingestion(opening).select(
        "account_id",
        F.col("order.id").alias("order_id"),
        F.lit("fill").alias("kind"),
        "update_id",
        F.col("order.symbol").alias("symbol"),
        F.unix_micros("event_ts").alias("event_ts_us"),
        F.col("order.filled_avg_price").alias("fill_price"),
        F.lit(-1).cast("long").alias("intent_id"),
        INGESTED_AT,
    )


def _with_plans(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """State-machine output with timestamps restored and plan attributes attached."""
    attrs = plans.select("intent_id", *_plan_attrs())
    return rows.withColumn("event_ts", F.timestamp_micros("event_ts_us")).join(
        attrs, "intent_id", "left"
    )


def add_accepted_plans(spark: SparkSession, data_dir: str, run: StreamRun) -> T.StructType:
    """Plan all that has been entered by now, and hand new accepted plans to the run; return their schema.

    A running matcher reads them as they come, also where the acknowledgement or the fill was there
    first. A plan stays as it was when it was first accepted, which is how its order was sent.
    """
    path = run.table("accepted_plans")
    plans = TradingData(spark, data_dir).accepted_plans
    known = sinks.read_existing(spark, path, plans.schema)
    new = plans if known is None else plans.join(known.select("intent_id"), "intent_id", "left_anti").select(*plans.columns)
    new.write.mode("append").parquet(path)
    return plans.schema


_UNIT_MS = {"second": 1_000, "minute": 60_000, "hour": 3_600_000, "day": 86_400_000,
            "week": 604_800_000}


def lateness_ms(lateness: str) -> int:
    """Milliseconds of a duration such as '7 days' or '90 minutes'."""
    amount, unit = lateness.split()
    return int(float(amount) * _UNIT_MS[unit.lower().rstrip("s")])


def match_stream(spark, data_dir, run: StreamRun, lateness: str = DEFAULT_LATENESS,
                 max_files_per_trigger=None, available_now=True, multiplier: int = 100,
                 pending_expiry: str | None = None):
    """Match opening fills to pending orders as plans, acks and updates arrive; write all outputs.

    Per micro-batch: the classified fills go to ``fill_matches`` (partition of
    the batch id, overwritten on replay), then the risk log, the exits in the
    outbox and the exceptions are written from that partition.
    """
    first_run = sinks.read_existing(spark, run.table("accepted_plans"), "intent_id long") is None
    plan_schema = add_accepted_plans(spark, data_dir, run)
    events = _pending_events(spark, data_dir, run, plan_schema, max_files_per_trigger).unionByName(
        _fill_events(spark, data_dir, max_files_per_trigger)
    ).withColumn("ingested_ms", (F.unix_micros(INGESTED_AT) / 1000).cast("long"))
    kept_for = [lateness_ms(lateness), lateness_ms(pending_expiry) if pending_expiry else None]
    step = match_state.make_block_function(*kept_for)
    # What a first run over the input available now has read is too new to expire before the run ends.
    too_new = available_now and first_run and min(ms for ms in kept_for if ms is not None) >= _UNIT_MS["day"]
    blocks = events.withWatermark(INGESTED_AT, "0 seconds").withColumns({
        "order_block": F.pmod(F.xxhash64(*ORDER_KEY), F.lit(ORDER_BLOCKS)),
        "account_id": F.col("account_id").cast("string"),
    })
    classified = blocks.groupBy("order_block").applyInPandasWithState(
        step,
        match_state.OUTPUT_SCHEMA,
        match_state.BLOCK_SCHEMA,
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        matches_path = run.table("fill_matches")
        stamped = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        stamped.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "batch_id"
        ).parquet(matches_path)
        written = spark.read.schema(stamped.schema).parquet(matches_path).filter(
            F.col("batch_id") == batch_id
        )
        if written.isEmpty():
            return
        # The state emits each order's match once, and a replayed batch emits
        # the same rows, so the risk log and exceptions append under their own
        # batch id: a replay overwrites only its own partitions and no batch
        # reads or rewrites earlier ones.
        exceptions = written.filter(F.col("match_status") != "matched").select(
            "update_id", *ORDER_KEY, "symbol", F.timestamp_micros("event_ts_us").alias("event_ts"), "fill_price",
            "match_status", _seconds_since("ingested_ms").alias("held_seconds"),
            utc_date(F.timestamp_micros("event_ts_us")).alias("event_date"),
            F.lit(batch_id).alias("batch_id"),
        )
        sinks.write_partitions(exceptions, run.table("fill_exceptions"), ["event_date", "batch_id"], "overwrite")
        matched = _with_plans(fills.matched(written), sinks.read_table(spark, run.table("accepted_plans"), plan_schema))
        risk = fills.risk_records(matched, multiplier).withColumn("batch_id", F.lit(batch_id))
        sinks.write_partitions(risk, run.table("risk_log"), ["opened_date", "batch_id"], "overwrite")
        sinks.write_order_requests(fills.exit_orders(matched), run.table("outbox"), distinct=True)

    return _run(classified, run, sink, available_now, idle_batches=not too_new)


def _seconds_since(ms: str):
    """Seconds from a time in milliseconds until now; 0 where clocks disagree."""
    now = F.unix_micros(F.current_timestamp()) / 1000
    return F.greatest((now - F.col(ms)) / 1000, F.lit(0.0))


def held_fills(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Fills still held for an order whose pending row has not arrived, from the state store."""
    state = spark.read.format("statestore").load(run.checkpoint)
    held_schema = (
        "array<struct<account_id:long, order_id:string, update_id:long, symbol:string, event_ts_us:long, "
        "fill_price:double, ingested_ms:long>>"
    )
    return state.select(F.explode(F.from_json("value.groupState.held", held_schema)).alias("h")).select(
        "h.update_id", "h.account_id", "h.order_id", F.lit("unknown_order").alias("match_status"), "h.symbol",
        F.timestamp_micros("h.event_ts_us").alias("event_ts"), "h.fill_price", "h.ingested_ms",
    )


def stream_fill_report(spark: SparkSession, run: StreamRun, multiplier: int = 100) -> DataFrame:
    """Every opening fill the stream has seen: emitted classifications plus held fills."""
    plans = spark.read.parquet(run.table("accepted_plans"))
    rows = _with_plans(sinks.read_table(spark, run.table("fill_matches"), match_state.OUTPUT_SCHEMA), plans)
    emitted = fills.with_fill_risk(rows, multiplier).select(
        "update_id", *ORDER_KEY, "intent_id", "symbol", "event_ts", "fill_price", "match_status",
        "fill_risk_percent",
    )
    held = held_fills(spark, run).select(
        "update_id", *ORDER_KEY, F.lit(None).cast("long").alias("intent_id"), "symbol", "event_ts",
        "fill_price", "match_status", F.lit(None).cast("double").alias("fill_risk_percent"),
    )
    return emitted.unionByName(held)


# ---- queries ---------------------------------------------------------------


def _fresh(spark: SparkSession, label: str) -> StreamRun:
    return StreamRun(fresh_work_dir(spark, label))


def stream_update_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The update feed built by the streaming job over all updates available now."""
    run = _fresh(spark, "stream-update-feed")
    update_feed_stream(spark, data_dir, run)
    return spark.read.parquet(run.table("update_feed")).select(*updates.FEED_COLUMNS)


def stream_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order status maintained by the streaming job over all updates available now."""
    run = _fresh(spark, "stream-order-status")
    order_status_stream(spark, data_dir, run)
    return read_order_status(spark, run)


def stream_submission_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed submissions reported by the streaming job over all acks available now."""
    run = _fresh(spark, "stream-submission-errors")
    submission_errors_stream(spark, data_dir, run)
    schema = "intent_id long, acked_at timestamp, error_message string, acked_date date"
    return sinks.read_table(spark, run.table("submission_errors"), schema).drop("acked_date")


def stream_order_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entry requests written by the streaming ticket job."""
    run = _fresh(spark, "stream-order-entry")
    order_entry_stream(spark, data_dir, run)
    return sinks.read_order_requests(spark, run.table("outbox"))


def stream_process_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every opening fill classified by the streaming matcher, with risk when matched."""
    run = _fresh(spark, "stream-process-fills")
    match_stream(spark, data_dir, run)
    return stream_fill_report(spark, run)


def stream_match_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match status of every opening fill from the streaming matcher."""
    return stream_process_fills(spark, data_dir).select(
        "update_id", *ORDER_KEY, "match_status"
    )


def stream_fill_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening fills that the streaming matcher could not match, and how long each was held.

    Fills still waiting for their order when the input ends are reported as
    ``unknown_order``, held until now.
    """
    run = _fresh(spark, "stream-fill-exceptions")
    match_stream(spark, data_dir, run)
    return read_fill_exceptions(spark, run)


def read_fill_exceptions(spark: SparkSession, run: StreamRun) -> DataFrame:
    """The exceptions that a run has written, and the fills that it still holds."""
    written = sinks.read_table(spark, run.table("fill_exceptions"), EXCEPTION_SCHEMA).drop("event_date", "batch_id")
    held = held_fills(spark, run).withColumn("held_seconds", _seconds_since("ingested_ms"))
    return written.unionByName(held.select(*written.columns))


def stream_risk_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The risk log appended by the streaming matcher."""
    run = _fresh(spark, "stream-risk-log")
    match_stream(spark, data_dir, run)
    schema = (
        "account_id long, order_id string, symbol string, opened_at timestamp, "
        "fill_risk_percent double, opened_date date, batch_id long"
    )
    stored = sinks.read_table(spark, run.table("risk_log"), schema)
    return stored.select(*ORDER_KEY, "symbol", "opened_at", "opened_date", "fill_risk_percent")


def reconcile_stream_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences between streaming and batch fill matching over the same log.

    One row per update id whose status differs, or that only one side has:
    ``difference`` is ``status_differs``, ``only_in_stream`` or ``only_in_batch``.
    """
    run = _fresh(spark, "reconcile-stream-matches")
    match_stream(spark, data_dir, run)
    stream = stream_fill_report(spark, run).select(
        "update_id", *ORDER_KEY, F.col("match_status").alias("stream_status")
    )
    data = TradingData(spark, data_dir)
    # Both sides match against the same plans, which the stream has written.
    data.accepted_plans = spark.read.parquet(run.table("accepted_plans"))
    batch = data.classified.select(
        "update_id",
        F.col("account_id").alias("b_account_id"),
        F.col("order_id").alias("b_order_id"),
        F.col("match_status").alias("batch_status"),
    )
    joined = stream.join(batch, "update_id", "full_outer")
    difference = (
        F.when(F.col("stream_status").isNull(), F.lit("only_in_batch"))
        .when(F.col("batch_status").isNull(), F.lit("only_in_stream"))
        .when(F.col("stream_status") != F.col("batch_status"), F.lit("status_differs"))
    )
    return joined.select(
        "update_id",
        F.coalesce("account_id", "b_account_id").alias("account_id"),
        F.coalesce("order_id", "b_order_id").alias("order_id"),
        "stream_status",
        "batch_status",
        difference.alias("difference"),
    ).filter(F.col("difference").isNotNull())
