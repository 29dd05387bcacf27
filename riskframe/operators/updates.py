"""The order-update log: deduplicated history, readable feed and order status.

Redelivered updates are identical copies sharing an ``update_id``; file
order differs from event order and some rows arrive hours late, so every
"latest" is decided by ``(event_ts, update_id)``, never by arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.numeric import utc_date
from riskframe.operators.fills import CLOSING_INTENTS, OPENING_INTENTS

FEED_COLUMNS = [
    "update_id",
    "account_id",
    "event_ts",
    "event",
    "symbol",
    "side",
    "type",
    "qty",
    "status",
    "limit_price",
    "stop_price",
    "fill_price",
]

STATUS_COLUMNS = [
    "account_id",
    "order_id",
    "last_event",
    "last_status",
    "last_event_ts",
    "events",
    "filled",
]


def clean_trade_updates(updates: DataFrame) -> DataFrame:
    """One row per distinct ``update_id``, all columns unchanged."""
    return updates.dropDuplicates(["update_id"])


def with_event_date(updates: DataFrame) -> DataFrame:
    """Add ``event_date``, the UTC date of ``event_ts`` (the history partition)."""
    return updates.withColumn("event_date", utc_date(F.col("event_ts")))


def update_feed(updates: DataFrame) -> DataFrame:
    """One flat, readable row per update; stateless, so it serves batch and stream.

    The event is upper-cased; the fill price shows only on 'fill' events.
    """
    return updates.select(
        "update_id",
        "account_id",
        "event_ts",
        F.upper("event").alias("event"),
        F.col("order.symbol").alias("symbol"),
        F.col("order.side").alias("side"),
        F.col("order.type").alias("type"),
        F.col("order.qty").alias("qty"),
        F.col("order.status").alias("status"),
        F.col("order.limit_price").alias("limit_price"),
        F.col("order.stop_price").alias("stop_price"),
        F.when(F.col("event") == "fill", F.col("order.filled_avg_price")).alias("fill_price"),
    )


def trade_update_feed(updates: DataFrame) -> DataFrame:
    """The feed over distinct updates."""
    return update_feed(clean_trade_updates(updates))


def order_status_latest(updates: DataFrame) -> DataFrame:
    """Latest lifecycle state per ``(account_id, order id)``.

    The log is hash-partitioned once on the order key; the copy removal and
    the aggregation both run inside that partitioning (copies of an update
    carry the same order key), so there is one shuffle and no partition holds
    more than a few orders' events.
    """
    keyed = updates.select(
        "account_id",
        F.col("order.id").alias("order_id"),
        "update_id",
        "event_ts",
        "event",
        F.col("order.status").alias("status"),
    )
    distinct = keyed.repartition("account_id", "order_id").dropDuplicates(
        ["account_id", "order_id", "update_id"]
    )
    last = F.max_by(F.struct("event", "status", "event_ts"), F.struct("event_ts", "update_id"))
    return distinct.groupBy("account_id", "order_id").agg(
        last.alias("_last"),
        F.count(F.lit(1)).alias("events"),
        F.bool_or(F.col("event") == "fill").alias("filled"),
    ).select(
        "account_id",
        "order_id",
        F.col("_last.event").alias("last_event"),
        F.col("_last.status").alias("last_status"),
        F.col("_last.event_ts").alias("last_event_ts"),
        "events",
        "filled",
    )


def stale_pending_orders(unfilled: DataFrame, status: DataFrame) -> DataFrame:
    """Each unfilled pending order with its latest broker event (null if none)."""
    return unfilled.select("account_id", "order_id", "intent_id", "symbol").join(
        status.select("account_id", "order_id", "last_event", "last_status", "last_event_ts"),
        ["account_id", "order_id"],
        "left",
    )


def daily_fill_activity(updates: DataFrame) -> DataFrame:
    """Fills per UTC day and symbol: all, opening, closing, and distinct accounts."""
    fills = (
        updates.filter(F.col("event") == "fill")
        .select(
            "update_id",
            "account_id",
            utc_date(F.col("event_ts")).alias("fill_date"),
            F.col("order.symbol").alias("symbol"),
            F.col("order.position_intent").alias("intent"),
        )
        .dropDuplicates(["update_id"])
    )
    return fills.groupBy("fill_date", "symbol").agg(
        F.count(F.lit(1)).alias("fills"),
        F.count(F.when(F.col("intent").isin(*OPENING_INTENTS), 1)).alias("opening_fills"),
        F.count(F.when(F.col("intent").isin(*CLOSING_INTENTS), 1)).alias("closing_fills"),
        F.count_distinct("account_id").alias("accounts"),
    )


def symbol_account_reach(updates: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct accounts per symbol (HyperLogLog++, relative sd ``rsd``).

    Sketches merge map-side, so a hot symbol costs one small sketch per task.
    """
    return updates.groupBy(F.col("order.symbol").alias("symbol")).agg(
        F.approx_count_distinct("account_id", rsd).alias("accounts")
    )
