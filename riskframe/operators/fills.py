"""Fill processing: pending orders, opening fills, matching, risk and exits.

A pending order is an accepted plan keyed by the broker order id its
acknowledgement carries. An opening fill is a 'fill' event whose position
intent opens a position. The first priced opening fill of a pending order,
by event time then update id, consumes it (``matched``); it is measured for
risk at its actual price against the planned stop and quantity, and gets
protective exits. Other opening fills are exceptions: ``unknown_order``,
``no_fill_price`` or ``duplicate_fill``, in that order.

All matching work is keyed by ``(account_id, order_id)``, so one hash
partitioning serves the fill/pending join, the ranking window and the
anti-join of unfilled orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.numeric import round2, round_half_even, safe_divide, utc_date
from riskframe.functions.orders import OPTION_MULTIPLIER, exit_side, option_multiplier
from riskframe.sources.schemas import ORDER_REQUEST_COLUMNS, PENDING_COLUMNS

OPENING_INTENTS = ("buy_to_open", "sell_to_open")
CLOSING_INTENTS = ("buy_to_close", "sell_to_close")
ORDER_KEY = ["account_id", "order_id"]
EXIT_FRACTION = 0.5
EXIT_ROLES = ("exit_oco", "exit_stop")

# Columns carried with the pending book for downstream reports.
PENDING_EXTRA = ["entry_price", "acked_at", "risk_percent"]


def distinct_acks(acks: DataFrame) -> DataFrame:
    """Collapse redelivered acknowledgements (copies share an ``intent_id``)."""
    return acks.dropDuplicates(["intent_id"])


def pending_orders(accepted_plans: DataFrame, acks: DataFrame) -> DataFrame:
    """Accepted plans keyed by the broker order id of their successful ack.

    Failed submissions (null ``order_id``) and plans without an ack give no
    row. Returns the pending columns plus the plan's entry price, the ack time
    and the account's risk percent.
    """
    ok = distinct_acks(acks).filter(F.col("order_id").isNotNull()).select(
        "intent_id", "order_id", "acked_at"
    )
    return accepted_plans.join(ok, "intent_id", "inner").select(*PENDING_COLUMNS, *PENDING_EXTRA)


def pending_columns(pending: DataFrame) -> DataFrame:
    """Project the pending book to its published columns."""
    return pending.select(*PENDING_COLUMNS)


def opening_fills(updates: DataFrame) -> DataFrame:
    """Fill events that open a position, one per distinct ``update_id``.

    Unpriced fills are kept; partial fills, closing fills and fills with no
    position intent are not. The filters reach the Parquet scan, including the
    nested ``order.position_intent``. Copies of an update carry the same order
    key, so they are removed inside a hash partitioning on that key, which the
    join with the pending book and the ranking window then reuse: the fills
    are shuffled once.
    """
    fills = updates.filter(
        (F.col("event") == "fill") & F.col("order.position_intent").isin(*OPENING_INTENTS)
    )
    return fills.select(
        "update_id",
        "account_id",
        F.col("order.id").alias("order_id"),
        F.col("order.symbol").alias("symbol"),
        F.col("order.side").alias("side"),
        "event_ts",
        F.col("order.filled_avg_price").alias("fill_price"),
        F.col("order.qty").alias("filled_qty"),
    ).repartition(*ORDER_KEY).dropDuplicates([*ORDER_KEY, "update_id"])


def match_fills(fills: DataFrame, pending: DataFrame) -> DataFrame:
    """Classify every opening fill and attach its pending order when known.

    Adds ``match_status`` and the pending columns (``intent_id``, ``qty``,
    plan side as ``plan_side``, ``stop_loss_price`` ...). Ranking uses a
    window over the order key, which reuses the join's partitioning.
    """
    plan = pending.select(
        *ORDER_KEY,
        "intent_id",
        F.col("symbol").alias("plan_symbol"),
        F.col("side").alias("plan_side"),
        "qty",
        "stop_loss_price",
        "take_profit_price",
        "is_options",
        "account_value",
        *PENDING_EXTRA,
        F.lit(True).alias("_pending"),
    )
    joined = fills.join(plan, ORDER_KEY, "left")
    priced = F.col("fill_price").isNotNull()
    rank = F.row_number().over(
        Window.partitionBy(*ORDER_KEY, priced).orderBy("event_ts", "update_id")
    )
    status = (
        F.when(F.col("_pending").isNull(), F.lit("unknown_order"))
        .when(~priced, F.lit("no_fill_price"))
        .when(F.col("_rank") == 1, F.lit("matched"))
        .otherwise(F.lit("duplicate_fill"))
    )
    return joined.withColumn("_rank", rank).withColumn("match_status", status).drop(
        "_rank", "_pending"
    )


def matched(classified: DataFrame) -> DataFrame:
    """The fills that consumed a pending order."""
    return classified.filter(F.col("match_status") == "matched")


def fill_risk_percent(multiplier: int = OPTION_MULTIPLIER):
    """Percent of account value at risk at the fill, to the cent.

    ``|fill - stop| * qty * mult / account_value * 100`` in doubles, left to
    right, with the planned quantity; null when the account value is 0.
    """
    mult = option_multiplier(F.col("is_options"), multiplier)
    at_risk = F.abs(F.col("fill_price") - F.col("stop_loss_price")) * F.col("qty") * mult
    return round2(safe_divide(at_risk, F.col("account_value")) * F.lit(100.0))


def with_fill_risk(classified: DataFrame, multiplier: int = OPTION_MULTIPLIER) -> DataFrame:
    """Add ``fill_risk_percent`` to matched rows (null on the others)."""
    return classified.withColumn(
        "fill_risk_percent",
        F.when(F.col("match_status") == "matched", fill_risk_percent(multiplier)),
    )


def risk_records(matched_fills: DataFrame, multiplier: int = OPTION_MULTIPLIER) -> DataFrame:
    """One risk record per matched order, dated by the fill's UTC event date."""
    return matched_fills.select(
        "account_id",
        "order_id",
        "symbol",
        F.col("event_ts").alias("opened_at"),
        utc_date(F.col("event_ts")).alias("opened_date"),
        fill_risk_percent(multiplier).alias("fill_risk_percent"),
    )


def fill_report(classified: DataFrame, multiplier: int = OPTION_MULTIPLIER) -> DataFrame:
    """One row per opening fill with its status and, when matched, its risk."""
    return with_fill_risk(classified, multiplier).select(
        "update_id",
        "account_id",
        "order_id",
        "intent_id",
        "symbol",
        "event_ts",
        "fill_price",
        "match_status",
        "fill_risk_percent",
    )


def _request(role, qty, type_, order_class, tif, limit_price, stop_price):
    return F.struct(
        F.lit(role).alias("role"),
        qty.cast("long").alias("qty"),
        F.lit(type_).alias("type"),
        F.lit(order_class).cast("string").alias("order_class"),
        F.lit(tif).alias("time_in_force"),
        limit_price.cast("double").alias("limit_price"),
        stop_price.cast("double").alias("stop_price"),
    )


def exit_orders(matched_fills: DataFrame, exit_fraction: float = EXIT_FRACTION) -> DataFrame:
    """Protective exits for each matched order, stocks and options in one pass.

    Stocks get an OCO limit for ``half = round(qty * exit_fraction)`` (halves to
    even) at target and stop, omitted when ``half`` is 0, and a plain stop for
    the rest, both 'gtc'. Options get one 'day' stop for the whole quantity.
    Both exits of a fill come from one generator row, so they are always
    written together.
    """
    qty = F.col("qty")
    half = round_half_even(qty * F.lit(float(exit_fraction)))
    stop = F.col("stop_loss_price")
    none = F.lit(None)
    oco = _request("exit_oco", half, "limit", "oco", "gtc", F.col("take_profit_price"), stop)
    stock_stop = _request("exit_stop", qty - half, "stop", None, "gtc", none, stop)
    option_stop = _request("exit_stop", qty, "stop", None, "day", none, stop)
    requests = F.when(F.col("is_options"), F.array(option_stop)).otherwise(
        F.array(oco, stock_stop)
    )
    return (
        matched_fills.select(
            "account_id",
            "intent_id",
            F.col("plan_symbol").alias("symbol"),
            exit_side(F.col("plan_side")).alias("side"),
            F.explode(requests).alias("_r"),
        )
        .select("account_id", "intent_id", "symbol", "side", "_r.*")
        .filter(F.col("qty") > 0)
        .select(*ORDER_REQUEST_COLUMNS)
    )


def stock_exits(matched_fills: DataFrame, exit_fraction: float = EXIT_FRACTION) -> DataFrame:
    """Target-or-stop pair and plain stop for matched stock orders."""
    return exit_orders(matched_fills.filter(~F.col("is_options")), exit_fraction)


def option_exits(matched_fills: DataFrame) -> DataFrame:
    """One day stop for the whole quantity of each matched option order."""
    return exit_orders(matched_fills.filter(F.col("is_options")))


def limit_orders(pending: DataFrame, time_in_force: str = "gtc") -> DataFrame:
    """A plain take-profit limit order for each pending stock order, exit side."""
    return pending.filter(~F.col("is_options")).select(
        "account_id",
        "intent_id",
        F.lit("limit").alias("role"),
        "symbol",
        exit_side(F.col("side")).alias("side"),
        "qty",
        F.lit("limit").alias("type"),
        F.lit(None).cast("string").alias("order_class"),
        F.lit(time_in_force).alias("time_in_force"),
        F.col("take_profit_price").alias("limit_price"),
        F.lit(None).cast("double").alias("stop_price"),
    )


def unfilled_orders(pending: DataFrame, classified: DataFrame) -> DataFrame:
    """Pending orders that no opening fill has consumed."""
    consumed = matched(classified).select(*ORDER_KEY)
    return pending.join(consumed, ORDER_KEY, "left_anti")


def slippage(matched_fills: DataFrame) -> DataFrame:
    """Matched fill price against the plan's indicative entry (positive is worse)."""
    slip = F.when(
        F.col("plan_side") == "buy", F.col("fill_price") - F.col("entry_price")
    ).otherwise(F.col("entry_price") - F.col("fill_price"))
    return matched_fills.select(
        "account_id",
        "order_id",
        "intent_id",
        F.col("plan_symbol").alias("symbol"),
        F.col("plan_side").alias("side"),
        "entry_price",
        "fill_price",
        slip.alias("slippage"),
        (safe_divide(slip, F.col("entry_price")) * F.lit(100.0)).alias("slippage_percent"),
    )


def fill_latency(matched_fills: DataFrame) -> DataFrame:
    """Seconds from the entry's acknowledgement to its matched fill."""
    micros = F.unix_micros(F.col("event_ts")) - F.unix_micros(F.col("acked_at"))
    return matched_fills.select(
        "account_id",
        "order_id",
        "acked_at",
        F.col("event_ts").alias("filled_at"),
        (micros / F.lit(1_000_000.0)).alias("ack_to_fill_seconds"),
    )


def risk_log_daily(risk: DataFrame) -> DataFrame:
    """Positions opened, total and largest risk per account and opening date."""
    return risk.groupBy("account_id", "opened_date").agg(
        F.count(F.lit(1)).alias("positions_opened"),
        F.sum("fill_risk_percent").alias("total_risk_percent"),
        F.max("fill_risk_percent").alias("max_risk_percent"),
    )


def risk_budget_breaches(matched_fills: DataFrame, multiplier: int = OPTION_MULTIPLIER) -> DataFrame:
    """Matched orders whose risk at fill exceeds the account's planned percent."""
    planned = F.coalesce(F.col("risk_percent"), F.lit(0.25))
    return (
        matched_fills.select(
            "account_id",
            "order_id",
            "intent_id",
            planned.alias("planned_risk_percent"),
            fill_risk_percent(multiplier).alias("fill_risk_percent"),
        )
        .filter(F.col("fill_risk_percent") > F.col("planned_risk_percent"))
        .withColumn("excess", F.col("fill_risk_percent") - F.col("planned_risk_percent"))
    )
