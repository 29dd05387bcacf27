"""Fill processing in increments: a run matches only orders that have something new.

Opening fills and pending orders are kept as logs, dealt to buckets by order. A run appends
what is new, reads the history of the orders that it concerns, and appends their matches
anew. Readers take the newest match of each fill, so any cut of the input into runs gives the
tables that one run over all of it would give.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.orders import OPTION_MULTIPLIER
from riskframe.operators import fills
from riskframe.sources import sinks

BUCKET, BUCKETS = "order_bucket", 256
FILL_LOG = (
    "update_id long, account_id long, order_id string, symbol string, side string, event_ts timestamp, "
    "fill_price double, filled_qty double, order_bucket int"
)
PENDING_LOG = (
    "account_id long, order_id string, intent_id long, symbol string, side string, qty long, stop_loss_price double, "
    "take_profit_price double, is_options boolean, account_value double, entry_price double, acked_at timestamp, "
    "risk_percent double, order_bucket int"
)
MATCH_LOG = (
    "update_id long, account_id long, order_id string, symbol string, event_ts timestamp, fill_price double, "
    "match_status string, intent_id long, plan_symbol string, plan_side string, qty long, stop_loss_price double, "
    "take_profit_price double, is_options boolean, account_value double, written_at timestamp, order_bucket int"
)


def _bucket() -> Column:
    return F.pmod(F.xxhash64(*fills.ORDER_KEY), F.lit(BUCKETS)).cast("int")


def _append(rows: DataFrame, path: str) -> None:
    sinks.write_partitions(rows.withColumn(BUCKET, _bucket()), path, [BUCKET], "append")


def _history(spark: SparkSession, path: str, schema: str, orders: DataFrame, buckets: list[int]) -> DataFrame:
    """The rows of some orders. Other buckets are not read."""
    log = sinks.read_table(spark, path, schema).filter(F.col(BUCKET).isin(buckets))
    return log.join(orders, fills.ORDER_KEY, "left_semi").drop(BUCKET)


def add_fills(spark: SparkSession, accepted_plans: DataFrame, acks: DataFrame, updates: DataFrame, out_dir: str) -> None:
    """Process new acknowledgements and updates, and request exits for the positions that they open.

    ``acks`` are the new acknowledgements and those whose plan is new. Rows that an earlier run has had change nothing.
    A late fill or acknowledgement can change how an order's other fills were matched:
    exits that no longer apply are withdrawn from the outbox.
    """
    paths = {name: os.path.join(out_dir, name) for name in ("opening_fills", "pending_orders", "fill_matches", "outbox")}
    new_fills, new_pending = fills.opening_fills(updates), fills.pending_orders(accepted_plans, acks)
    orders = new_fills.select(*fills.ORDER_KEY).union(new_pending.select(*fills.ORDER_KEY)).distinct().persist()
    try:
        buckets = [row[0] for row in orders.select(_bucket()).distinct().collect()]
        _append(new_fills, paths["opening_fills"])
        _append(new_pending, paths["pending_orders"])
        known = _history(spark, paths["opening_fills"], FILL_LOG, orders, buckets).dropDuplicates([*fills.ORDER_KEY, "update_id"])
        pending = _history(spark, paths["pending_orders"], PENDING_LOG, orders, buckets).dropDuplicates(["intent_id"])
        matches = fills.match_fills(known, pending).withColumn("written_at", F.current_timestamp())
        columns = [c.split()[0] for c in MATCH_LOG.split(", ")][:-1]
        _append(matches.select(*columns), paths["fill_matches"])
        matched = read_matches(spark, out_dir, buckets).filter("match_status = 'matched'").join(orders, fills.ORDER_KEY, "left_semi")
        exits = sinks.read_order_requests(spark, paths["outbox"]).filter(F.col("role").isin(*fills.EXIT_ROLES))
        earlier = exits.join(pending.select("intent_id"), "intent_id", "left_semi")
        sinks.write_order_requests(fills.exit_orders(matched), paths["outbox"], replaces=earlier)
    finally:
        orders.unpersist()


def read_matches(spark: SparkSession, out_dir: str, buckets: list[int] | None = None) -> DataFrame:
    """Every opening fill with its order and status, as the last run that concerned it has left it."""
    log = sinks.read_table(spark, os.path.join(out_dir, "fill_matches"), MATCH_LOG)
    if buckets is not None:
        log = log.filter(F.col(BUCKET).isin(buckets))
    key = [*fills.ORDER_KEY, "update_id"]
    values = [c for c in log.columns if c not in (*key, "written_at", BUCKET)]
    newest = log.groupBy(*key).agg(F.max_by(F.struct(*values), "written_at").alias("_newest"))
    return newest.select(*key, "_newest.*")


def read_risk_log(spark: SparkSession, out_dir: str, multiplier: int = OPTION_MULTIPLIER) -> DataFrame:
    """One risk record for each position opened so far."""
    return fills.risk_records(fills.matched(read_matches(spark, out_dir)), multiplier)


def read_exceptions(spark: SparkSession, out_dir: str) -> DataFrame:
    """The opening fills that have no exits so far."""
    return read_matches(spark, out_dir).filter("match_status <> 'matched'").select(
        "update_id", *fills.ORDER_KEY, "symbol", "event_ts", "fill_price", "match_status"
    )
