"""What positions earned, from the fill history: first in, first out.

Quantities add up as decimals, so that fractional parts of an order leave no
rounding dust open. Work is keyed by account, symbol and day; only daily totals are
carried over from day to day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.numeric import round2, safe_divide, utc_date
from riskframe.functions.orders import OPTION_MULTIPLIER
from riskframe.operators.fills import CLOSING_INTENTS, OPENING_INTENTS, ORDER_KEY

OPTION_SYMBOL = r"[0-9]{6}[CP][0-9]{8}$"
QTY = "decimal(28,9)"
NO_DAY = dt.date(1000, 1, 1)


def symbol_multiplier(symbol: Column) -> Column:
    """100 for option contract symbols, 1 for others."""
    return F.when(symbol.rlike(OPTION_SYMBOL), F.lit(OPTION_MULTIPLIER)).otherwise(F.lit(1))


def _first_fills(updates: DataFrame) -> DataFrame:
    """The first priced opening fill and the first priced closing fill of every order, with its ``book`` and ``day``.

    ``opens`` is read from the fill. As a grouping key, it would let Spark push filters on it down to the
    log, which would then be read and shuffled once for opening and once for all fills.
    """
    intent = F.col("order.position_intent")
    fills = updates.filter(
        (F.col("event") == "fill")
        & F.col("order.filled_avg_price").isNotNull()
        & intent.isin(*OPENING_INTENTS, *CLOSING_INTENTS)
    )
    fill = F.struct(
        "event_ts",
        "update_id",
        F.col("order.symbol").alias("symbol"),
        F.col("order.side").alias("side"),
        F.col("order.qty").alias("qty"),
        F.col("order.filled_avg_price").alias("price"),
        intent.isin("buy_to_open", "sell_to_close").alias("is_long"),
        intent.isin(*OPENING_INTENTS).alias("opens"),
    )
    return (
        fills.groupBy("account_id", F.col("order.id").alias("order_id"), intent.isin(*OPENING_INTENTS))
        .agg(F.min(fill).alias("fill"))
        .select(
            F.struct("account_id", "fill.symbol", "fill.is_long").alias("book"),
            F.coalesce(utc_date(F.col("fill.event_ts")), F.lit(NO_DAY)).alias("day"),
            "order_id",
            *(f"fill.{c}" for c in ("opens", "event_ts", "update_id", "side", "qty", "price")),
        )
    )


def _closings(fills: DataFrame) -> DataFrame:
    """Closing fills, once for every day whose opened quantity they closed some of.

    ``day`` is that day, and ``upto`` is where the closed quantity ends, counted from the first
    that was opened on it. Closing quantity beyond what is open at the time closes nothing.
    Fills are put in order within their day. Only one row for each day is put in order for a whole book.
    """
    opens, none = F.col("opens"), F.lit(0).cast(QTY)
    units = F.coalesce(F.col("qty").cast(QTY), none)
    by_time = Window.partitionBy("book", "day").orderBy("event_ts", "update_id")
    so_far = by_time.rowsBetween(Window.unboundedPreceding, 0)
    running = (
        fills.withColumn("opened", F.sum(F.when(opens, units).otherwise(none)).over(so_far).cast(QTY))
        .withColumn("asked", F.sum(F.when(opens, none).otherwise(units)).over(so_far).cast(QTY))
        .withColumn("room", F.min(F.when(~opens, F.col("opened") - F.col("asked"))).over(so_far).cast(QTY))
    )
    earlier = Window.partitionBy("book").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opened_on = F.struct("day", F.col("opened_before").alias("start"), F.col("end"))
    days = (
        # The last fill of a day has the day's totals.
        running.withColumn("next_day", F.lead("day").over(by_time))
        .where("next_day is null")
        .select("book", "day", "opened", "asked", "room")
        .withColumn("opened_before", F.coalesce(F.sum("opened").over(earlier), none).cast(QTY))
        .withColumn("asked_before", F.coalesce(F.sum("asked").over(earlier), none).cast(QTY))
        .withColumn("ahead", (F.col("opened_before") - F.col("asked_before")).cast(QTY))
        .withColumn("room_before", F.least(F.min((F.col("ahead") + F.col("room")).cast(QTY)).over(earlier), none))
        .withColumn("end", (F.col("opened_before") + F.col("opened")).cast(QTY))
        .withColumn("opened_on", F.collect_list(F.when(F.col("opened") > 0, opened_on)).over(Window.partitionBy("book")))
        .where("asked > 0")
    )

    def closed(asked: Column, room: Column) -> Column:
        """All that the book has closed by a moment: what was asked for, less what found nothing open."""
        return (F.col("asked_before") + asked + F.least("room_before", (F.col("ahead") + room).cast(QTY))).cast(QTY)

    def between(start: Column, end: Column) -> Column:
        return F.filter("opened_on", lambda on: (on["end"] > start) & (on["start"] < end))

    nothing = F.lit(None).cast(QTY)
    carried = days.select(
        "book", "day", "asked_before", "ahead", "room_before",
        between(closed(none, nothing), closed(F.col("asked"), F.col("room"))).alias("opened_on"),
    )
    return (
        running.withColumn("start_room", F.lag("room").over(by_time))
        .where(~opens)
        .join(carried, ["book", "day"])
        .withColumn("start", closed(F.col("asked") - units, F.col("start_room")))
        .withColumn("end", closed(F.col("asked"), F.col("room")))
        .select("book", "opens", "event_ts", "update_id", "price", "end", F.explode(between(F.col("start"), F.col("end"))).alias("on"))
        .select(
            "book", "on.day", "opens", "event_ts", "update_id", "price",
            (F.least("end", "on.end") - F.col("on.start")).cast(QTY).alias("upto"),
        )
    )


def trade_results(updates: DataFrame) -> DataFrame:
    """One row per opening order: how much of it was closed, when, and the profit so far.

    Opened and closed quantities of an account's symbol are laid end to end on one
    scale each. Where an opened and a closed stretch overlap, that fill closed that
    order. Closing quantity beyond what is open at the time is dropped, which keeps
    the closed total at or below the opened one. Everything is running totals over
    sorted fills; no fill is compared with every other. The scale is cut where the
    days of the opening fills end, so that no task sorts all fills of a busy symbol.
    """
    opens, none = F.col("opens"), F.lit(0).cast(QTY)
    units = F.col("qty").cast(QTY)
    fills = _first_fills(updates)
    sides = fills.where(opens).unionByName(_closings(fills), allowMissingColumns=True)
    day = Window.partitionBy("book", "day")
    so_far = day.orderBy("event_ts", "update_id").rowsBetween(Window.unboundedPreceding, 0)
    opened = F.sum(F.when(opens, F.coalesce(units, none)).otherwise(none)).over(so_far)
    # Read from the far end, the last opening and the last closing fill seen own the stretch that ends here.
    far_first = F.desc("upto"), F.desc("event_ts"), F.desc("update_id")
    backwards = day.orderBy(*far_first)
    seen = backwards.rowsBetween(Window.unboundedPreceding, 0)
    stretches = sides.withColumn("upto", F.when(opens, opened).otherwise(F.col("upto")).cast(QTY)).select(
        "*",
        F.count(F.when(opens, 1)).over(seen).alias("opening"),
        F.last(F.when(opens, F.col("price")), ignorenulls=True).over(seen).alias("open_price"),
        F.last(F.when(~opens, F.col("price")), ignorenulls=True).over(seen).alias("close_price"),
        F.last(F.when(~opens, F.struct("event_ts")), ignorenulls=True).over(seen).alias("close"),
        (F.col("upto") - F.coalesce(F.lead("upto").over(backwards), none)).alias("part"),
        F.max(F.when(~opens, F.col("upto"))).over(day).alias("closed_upto"),
    )
    of_order = Window.partitionBy("book", "day", "opening").orderBy(*far_first).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    gain = F.col("part").cast("double") * (F.col("close_price") - F.col("open_price"))
    start = F.col("upto") - F.coalesce(units, none)
    closed = F.greatest(F.least("upto", F.coalesce("closed_upto", none)) - start, none)
    results = (
        stretches.withColumn("gain", F.coalesce(F.sum(F.when(F.col("part") > 0, gain)).over(of_order), F.lit(0.0)))
        .where(opens)
        .withColumn("closed", closed)
    )
    signed = F.when(F.col("book.is_long"), F.col("gain")).otherwise(-F.col("gain")) * symbol_multiplier(F.col("book.symbol"))
    return results.select(
        "book.account_id",
        "order_id",
        "book.symbol",
        "side",
        F.col("event_ts").alias("opened_at"),
        F.col("price").alias("entry_price"),
        "qty",
        F.col("closed").cast("double").alias("closed_qty"),
        F.when((F.col("closed") > 0) & (F.col("closed") == units), F.col("close.event_ts")).alias("closed_at"),
        # Adding zero turns a negative zero into a plain one.
        (round2(signed) + F.lit(0.0)).alias("profit"),
    )


def account_performance(results: DataFrame, pending: DataFrame, accounts: DataFrame, budgets: DataFrame) -> DataFrame:
    """Closed trades of each account: wins, profit, deepest fall from a peak, and reward against plan.

    Each day's trades are put in order on their own: how far they rise from the day's
    start, and how deep they fall within it. Only one row for each day is put in order for a whole account.
    """
    stops = pending.select(*ORDER_KEY, "stop_loss_price")
    trades = (
        results.filter(F.col("closed_at").isNotNull())
        .join(stops, ORDER_KEY, "left")
        .withColumn("cents", F.col("profit").cast("decimal(28,2)"))
        .withColumn("day", F.to_date("closed_at"))
    )
    in_day = Window.partitionBy("account_id", "day").orderBy("closed_at", "order_id").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = F.abs(F.col("entry_price") - F.col("stop_loss_price")) * F.col("qty") * symbol_multiplier(F.col("symbol"))
    reward = safe_divide(F.col("profit"), at_risk)
    days = (
        trades.withColumn("running", F.sum("cents").over(in_day))
        .withColumn("fall", F.max("running").over(in_day) - F.col("running"))
        .groupBy("account_id", "day")
        .agg(
            F.count(F.lit(1)).alias("trades"),
            F.count(F.when(F.col("profit") > 0, 1)).alias("wins"),
            F.sum("cents").alias("profit"),
            F.max("running").alias("top"),
            F.min("running").alias("bottom"),
            F.max("fall").alias("fall"),
            F.sum(reward).alias("reward"),
            F.count(reward).alias("rewards"),
        )
    )
    earlier = Window.partitionBy("account_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("profit").over(earlier), F.lit(0))
    peak = F.greatest(F.lit(0), F.coalesce(F.max("top_so_far").over(earlier), F.lit(0)))
    judged = (
        days.withColumn("start", start)
        .withColumn("top_so_far", F.col("start") + F.col("top"))
        .withColumn("fall", F.greatest("fall", peak - F.col("start") - F.col("bottom")))
        .groupBy("account_id")
        .agg(
            F.sum("trades").alias("trades"),
            F.sum("wins").alias("wins"),
            F.sum("profit").cast("double").alias("profit"),
            F.max("fall").cast("double").alias("max_drawdown"),
            safe_divide(F.sum("reward"), F.sum("rewards")).alias("reached_reward"),
        )
    )
    return (
        judged.join(accounts.select("account_id", "is_paper"), "account_id", "left")
        .join(budgets.select("account_id", F.col("risk_reward").alias("planned_reward")), "account_id", "left")
        .select(
            "account_id", "is_paper", "trades", "wins", "profit", "max_drawdown", "reached_reward", "planned_reward"
        )
    )


def holdings(updates: DataFrame, typed_positions: DataFrame) -> DataFrame:
    """Holdings of every account and symbol by the fill history and by the broker's snapshot; 0 where one lacks the pair."""
    first = (
        updates.filter(F.col("event") == "fill")
        .groupBy("account_id", F.col("order.id").alias("order_id"))
        .agg(F.min(F.struct("event_ts", "update_id", "order.symbol", "order.side", "order.qty")).alias("fill"))
    )
    units = F.col("fill.qty").cast(QTY)
    signed = F.when(F.col("fill.side") == "buy", units).when(F.col("fill.side") == "sell", -units).otherwise(0)
    logged = first.groupBy("account_id", F.col("fill.symbol").alias("symbol")).agg(
        F.sum(signed).cast("double").alias("log_qty")
    )
    held = typed_positions.select("account_id", "symbol", F.col("qty").alias("broker_qty")).distinct()
    return logged.join(held, ["account_id", "symbol"], "full_outer").fillna(0.0, ["log_qty", "broker_qty"])


def reconcile_positions(updates: DataFrame, typed_positions: DataFrame) -> DataFrame:
    """Account and symbol pairs whose holdings by the fill history differ from the broker's snapshot."""
    return holdings(updates, typed_positions).filter(F.col("log_qty") != F.col("broker_qty")).withColumn(
        "difference", F.col("broker_qty") - F.col("log_qty")
    )


def exit_coverage(matched_fills: DataFrame, outbox: DataFrame) -> DataFrame:
    """Per matched order, the filled quantity that no stop among the outbox's exits covers."""
    stops = (
        outbox.filter(F.col("role").isin("exit_oco", "exit_stop") & F.col("stop_price").isNotNull())
        .groupBy("intent_id")
        .agg(F.sum("qty").alias("stop_qty"))
    )
    uncovered = F.greatest(F.col("filled_qty") - F.col("stop_qty"), F.lit(0.0))
    return (
        matched_fills.select(*ORDER_KEY, "intent_id", F.col("plan_symbol").alias("symbol"), "filled_qty")
        .join(stops, "intent_id", "left")
        .withColumn("stop_qty", F.coalesce("stop_qty", F.lit(0)))
        .withColumn("uncovered_qty", uncovered)
        .select(*ORDER_KEY, "intent_id", "symbol", "filled_qty", "stop_qty", "uncovered_qty",
                (F.col("uncovered_qty") == 0).alias("covered"))
    )
