"""What the exits of a plan would have earned on the prices that followed it.

A search for the first price that reaches a level looks into ever longer times: the rest
of its minute, the later minutes of that day, the later days. Minutes and days keep their
lowest and highest price, so only one day and one minute with a hit are opened. Every step
is a join on a symbol and a time, whose lists are as long as a day or the calendar at most.
No plan meets all prices of its symbol.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.numeric import finite, round2, round_half_even
from riskframe.functions.orders import OPTION_MULTIPLIER, option_multiplier
from riskframe.operators.fills import EXIT_FRACTION
from riskframe.session import checkpoint_root

TRADED = ("fill", "partial_fill")
LAST_ID = (1 << 63) - 1


def _minute(ts: Column) -> Column:
    return F.call_function("div", F.unix_micros(ts), F.lit(60_000_000))


def _day(minute: Column) -> Column:
    return F.call_function("div", minute, F.lit(1440))


def traded_prices(updates: DataFrame) -> DataFrame:
    """The prices of each symbol and minute in order, with the lowest and highest. Repeated updates do no harm."""
    price = F.col("order.filled_avg_price")
    tick = F.struct("event_ts", "update_id", price.alias("low"), price.alias("high"))
    minutes = (
        updates.filter(F.col("event").isin(*TRADED) & finite(price))
        .groupBy(F.col("order.symbol").alias("symbol"), _minute(F.col("event_ts")).alias("minute"))
        .agg(F.min(price).alias("low"), F.max(price).alias("high"), F.sort_array(F.collect_list(tick)).alias("ticks"))
    )
    checkpoint_root(updates.sparkSession)
    return minutes.checkpoint()


def first_reaching(searches: DataFrame, minutes: DataFrame) -> DataFrame:
    """Add ``hit``: the first price after a moment that is at or beyond a level; null if none is.

    ``searches`` has ``symbol, after_ts, after_id, rising, level``. A rising search wants a
    price of ``level`` or more, any other one of ``level`` or less. ``minutes`` comes from :func:`traded_prices`.
    """
    spans = minutes.select("symbol", _day(F.col("minute")).alias("day"), "minute", "low", "high")
    extremes = F.min("low").alias("low"), F.max("high").alias("high")
    days = spans.groupBy("symbol", "day").agg(*extremes, F.sort_array(F.collect_list(F.struct("minute", "low", "high"))).alias("parts"))
    symbols = days.groupBy("symbol").agg(F.sort_array(F.collect_list(F.struct("day", "low", "high"))).alias("parts"))
    ticks = minutes.select("symbol", "minute", F.col("ticks").alias("parts"))
    days = days.select("symbol", "day", "parts")

    def reached(part: Column) -> Column:
        return F.when(F.col("rising"), part["high"] >= F.col("level")).otherwise(part["low"] <= F.col("level"))

    def first(later=lambda part: F.lit(True)) -> Column:
        return F.try_element_at(F.filter("parts", lambda part: later(part) & reached(part)), F.lit(1))

    def look(rows: DataFrame, within: DataFrame, keys: list[str], name: str, found: Column) -> DataFrame:
        known = F.coalesce(F.col(name), found) if name in rows.columns else found
        return rows.join(within, keys, "left").withColumn(name, known).drop("parts")

    def after(part: Column) -> Column:
        return F.struct(part["event_ts"], part["update_id"]) > F.struct("after_ts", "after_id")

    rows = searches.withColumn("minute", _minute(F.col("after_ts"))).withColumn("day", _day(F.col("minute")))
    rows = look(rows, ticks, ["symbol", "minute"], "hit", first(after))
    rows = look(rows, days, ["symbol", "day"], "hit_minute", first(lambda part: part["minute"] > F.col("minute"))["minute"])
    rows = look(rows, symbols, ["symbol"], "hit_day", first(lambda part: part["day"] > F.col("day"))["day"])
    rows = look(rows.drop("day", "minute").withColumnRenamed("hit_day", "day"), days, ["symbol", "day"], "hit_minute", first()["minute"])
    rows = look(rows.withColumnRenamed("hit_minute", "minute"), ticks, ["symbol", "minute"], "hit", first())
    return rows.select(*searches.columns, F.struct("hit.event_ts", "hit.update_id", F.col("hit.low").alias("price")).alias("hit"))


def backtest(
    plans: DataFrame, minutes: DataFrame, exit_fraction: float = EXIT_FRACTION, multiplier: int = OPTION_MULTIPLIER
) -> DataFrame:
    """One row per accepted plan: when it would have been entered and left, what is left open, and the profit.

    A plan enters at its symbol's first price after ``created_at``. The first price at or
    beyond the stop closes all that is left, at that price. An earlier one at or beyond
    the target closes the part of a stock position that has a target, at the target.
    """
    part = F.when(F.col("is_options"), 0).otherwise(round_half_even(F.col("qty") * F.lit(exit_fraction))).cast("long")
    plan = F.struct("account_id", "side", "qty", "is_options", "stop_loss_price", "take_profit_price", part.alias("part"))
    entered = first_reaching(
        plans.select("intent_id", plan.alias("plan"), "symbol", F.col("created_at").alias("after_ts"), F.lit(LAST_ID).alias("after_id"),
                     F.lit(True).alias("rising"), F.lit(float("-inf")).alias("level")),
        minutes,
    )
    buys = F.col("plan.side") == "buy"
    stop = F.struct(F.lit("stop").alias("exit"), (~buys).alias("rising"), F.col("plan.stop_loss_price").alias("level"))
    target = F.struct(F.lit("target").alias("exit"), buys.alias("rising"), F.col("plan.take_profit_price").alias("level"))
    wanted = F.when(F.col("plan.part") > 0, F.array(stop, target)).otherwise(F.array(stop))
    # Every plan has a search for its stop. Only that one carries the plan through the joins.
    searches = entered.select(
        "intent_id", "symbol", "plan", F.col("hit.event_ts").alias("after_ts"), F.col("hit.update_id").alias("after_id"),
        F.col("hit.price").alias("entry_price"), F.inline(wanted),
    ).withColumns({c: F.when(F.col("exit") == "stop", F.col(c)) for c in ("plan", "entry_price")})
    of = lambda name: F.max(F.when(F.col("exit") == name, F.col("hit"))).alias(name)
    same = lambda name: F.first(name, ignorenulls=True).alias(name)
    left = first_reaching(searches, minutes).groupBy("intent_id").agg(*map(same, ("symbol", "plan", "after_ts", "entry_price")), of("stop"), of("target"))

    moment = lambda name: F.struct(f"{name}.event_ts", f"{name}.update_id")
    stopped = F.col("stop.event_ts").isNotNull()
    on_target = F.coalesce(F.col("target.event_ts").isNotNull() & (~stopped | (moment("target") < moment("stop"))), F.lit(False))
    by_target = F.when(on_target, F.col("plan.part")).otherwise(0)
    by_stop = F.when(stopped, F.col("plan.qty") - by_target).otherwise(0)
    gain = F.when(on_target, by_target * (F.col("plan.take_profit_price") - F.col("entry_price"))).otherwise(0.0) + F.when(
        stopped, by_stop * (F.col("stop.price") - F.col("entry_price"))
    ).otherwise(0.0)
    signed = F.when(buys, gain).otherwise(-gain) * option_multiplier(F.col("plan.is_options"), multiplier)
    return left.select(
        "intent_id", "plan.account_id", "symbol", "plan.side", "plan.qty",
        F.col("after_ts").alias("entered_at"),
        F.col("entry_price").alias("fill_price"),
        F.when(on_target, F.col("target.event_ts")).alias("target_at"),
        F.col("stop.event_ts").alias("stop_at"),
        F.when(F.col("after_ts").isNull(), 0).otherwise(F.col("plan.qty") - by_target - by_stop).cast("long").alias("open_qty"),
        # Adding zero turns a negative zero into a plain one.
        (round2(signed) + F.lit(0.0)).alias("profit"),
    )
