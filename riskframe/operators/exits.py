"""Protective exits over time: which order stands in an exit's place now, and what it could do.

A broker replaces an order by another one, which can be replaced in turn. Every replacement
has at most one successor, so chains are followed by doubling: after each pass, a link
reaches twice as far. A chain of 1,000 orders takes ten passes, however many chains there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.operators.fills import CLOSING_INTENTS
from riskframe.session import checkpoint_root

ENDED = ("fill", "canceled", "expired")
#: Stands before every replacement id.
BEFORE_ALL = -(1 << 63)


def _saved(rows: DataFrame) -> DataFrame:
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def _exits(updates: DataFrame) -> DataFrame:
    """Closing orders with the terms of their first update, and whether each order of the log has ended."""
    first = F.min_by(
        F.struct("order.symbol", "order.side", "order.qty", "order.limit_price", "order.stop_price", "order.position_intent"),
        F.struct("event_ts", "update_id"),
    )
    orders = updates.groupBy("account_id", F.col("order.id").alias("order_id")).agg(
        first.alias("first"), F.bool_or(F.col("event").isin(*ENDED)).alias("ended")
    )
    return orders.select("account_id", "order_id", "first.*", "ended")


def _with_next(places: DataFrame) -> DataFrame:
    """Add ``next``: the lowest replacement above ``at`` of the order that each place has reached.

    Places and replacements lie side by side in the order of their numbers, so that an
    order that was replaced many times costs no more than its rows.
    """
    above = Window.partitionBy("account_id", "reached").orderBy("at").rangeBetween(1, Window.unboundedFollowing)
    return places.withColumn("next", F.min("offered").over(above)).filter(F.col("offered").isNull()).drop("offered")


def follow_replacements(updates: DataFrame, replacements: DataFrame) -> DataFrame:
    """For each protective exit, the order that stands in its place after all replacements.

    From an exit, the first replacement of it is followed, and from there always the first later one of the order
    reached. Returns ``account_id, order_id, symbol, side, replacements`` (how many were followed),
    ``current_order_id``, its ``qty, limit_price, stop_price``, the exit's ``first_stop_price``, and ``standing``:
    whether no order of the chain has been filled, cancelled or has expired. Redelivered rows count once.
    """
    orders = _exits(updates)
    exits = orders.filter(F.col("position_intent").isin(*CLOSING_INTENTS))
    rows = replacements.dropDuplicates(["replacement_id"])
    none = F.lit(None).cast("long")
    offers = rows.select("account_id", F.col("old_order_id").alias("reached"), F.col("replacement_id").alias("at"), none.alias("link"),
                         F.lit(None).cast("string").alias("exit_id"), F.col("replacement_id").alias("offered"))
    links = rows.select("account_id", F.col("new_order_id").alias("reached"), F.col("replacement_id").alias("at"),
                        F.col("replacement_id").alias("link"), F.lit(None).cast("string").alias("exit_id"), none.alias("offered"))
    starts = exits.select("account_id", F.col("order_id").alias("reached"), F.lit(BEFORE_ALL).alias("at"), none.alias("link"),
                          F.col("order_id").alias("exit_id"), none.alias("offered"))
    placed = _saved(_with_next(offers.union(links).union(starts)))

    ended = orders.select("account_id", F.col("order_id").alias("reached"), "ended")
    reach = _saved(
        placed.filter(F.col("link").isNotNull())
        .join(ended, ["account_id", "reached"], "left")
        .select("link", F.col("link").alias("last"), "next", F.lit(1).cast("long").alias("steps"), F.coalesce("ended", F.lit(False)).alias("ended"))
    )
    while not reach.filter(F.col("next").isNotNull()).isEmpty():
        onward = reach.select(
            F.col("link").alias("next"), F.col("last").alias("last_"), F.col("next").alias("next_"), F.col("steps").alias("steps_"), F.col("ended").alias("ended_")
        )
        moved = reach.filter(F.col("next").isNotNull()).join(onward, "next").select(
            "link", F.col("last_").alias("last"), F.col("next_").alias("next"),
            (F.col("steps") + F.col("steps_")).alias("steps"), (F.col("ended") | F.col("ended_")).alias("ended"),
        )
        reach = _saved(moved.union(reach.filter(F.col("next").isNull())))

    terms = rows.select(F.col("replacement_id").alias("last"), "new_order_id", *(F.col(c).alias(f"new_{c}") for c in ("qty", "limit_price", "stop_price")))
    chains = reach.select(F.col("link").alias("next"), "last", "steps", F.col("ended").alias("chain_ended")).join(terms, "last")
    first = placed.filter(F.col("exit_id").isNotNull()).select("account_id", F.col("exit_id").alias("order_id"), "next")
    found = exits.join(first.join(chains, "next"), ["account_id", "order_id"], "left")
    replaced = F.col("last").isNotNull()

    def term(name: str) -> Column:
        return F.when(replaced, F.col(f"new_{name}")).otherwise(F.col(name)).alias(name)

    return found.select(
        "account_id", "order_id", "symbol", "side",
        F.coalesce("steps", F.lit(0).cast("long")).alias("replacements"),
        F.coalesce("new_order_id", "order_id").alias("current_order_id"),
        term("qty"), term("limit_price"), F.col("stop_price").alias("first_stop_price"), term("stop_price"),
        (~F.col("ended") & ~F.coalesce("chain_ended", F.lit(False))).alias("standing"),
    )


def orphaned_exits(followed: DataFrame, holdings: DataFrame) -> DataFrame:
    """Standing exits that would open or enlarge a position, as neither source shows one that they could reduce.

    ``holdings`` has ``log_qty`` and ``broker_qty`` by account and symbol.
    """
    held = followed.filter("standing").join(holdings, ["account_id", "symbol"], "left").fillna(0.0, ["log_qty", "broker_qty"])
    nothing_long = (F.col("side") == "sell") & (F.greatest("log_qty", "broker_qty") <= 0)
    nothing_short = (F.col("side") == "buy") & (F.least("log_qty", "broker_qty") >= 0)
    return held.filter(nothing_long | nothing_short).select(
        "account_id", "order_id", F.col("current_order_id").alias("cancel_order_id"), "symbol", "side", "qty", "log_qty", "broker_qty"
    )


def peak_open_risk(risk: DataFrame, results: DataFrame) -> DataFrame:
    """The most that each account had at risk at once, when that was first so, and with how many positions.

    A position counts in full from its opening until it is closed, that instant excluded. Changes of
    an instant are added up first. Each day's changes and their highest running sums are
    found on their own; only one row for each day is put in order for a whole account.
    """
    closings = results.select(F.col("account_id").alias("closed_account"), F.col("order_id").alias("closed_order"), "closed_at")
    # A plain equality would have Spark filter null accounts from one part of the results' plan only, and
    # then compute the steps twice that its parts share.
    same_order = F.col("account_id").eqNullSafe(F.col("closed_account")) & (F.col("order_id") == F.col("closed_order"))
    percent = F.coalesce(F.nanvl("fill_risk_percent", F.lit(0.0)), F.lit(0.0)).cast("decimal(28,2)")
    open_for = (
        risk.join(closings, same_order, "left")
        .filter(F.col("closed_at").isNull() | (F.col("closed_at") > F.col("opened_at")))
        .select("account_id", "opened_at", "closed_at", percent.alias("percent"))
    )
    opening = F.struct(F.col("opened_at").alias("at"), F.col("percent").alias("risk_change"), F.lit(1).alias("positions_change"))
    closing = F.struct(F.col("closed_at").alias("at"), (-F.col("percent")).alias("risk_change"), F.lit(-1).alias("positions_change"))
    changes = (
        open_for.select("account_id", F.inline(F.array(opening, closing)))
        .filter(F.col("at").isNotNull())
        .withColumn("day", F.to_date("at"))
    )
    day = Window.partitionBy("account_id", "day")
    # A range takes in all changes of an instant.
    in_day = day.orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    running = changes.select(
        "*", F.sum("risk_change").over(in_day).alias("risk"), F.sum("positions_change").over(in_day).alias("positions")
    ).withColumn("fewest", F.min("positions").over(day))
    # The highest risk, and of its instants the earliest.
    top = F.struct("risk", (-F.unix_micros("at")).alias("earlier"), "at", "positions")
    # Nothing may be open where a day has the fewest positions, which only the days before tell. Those instants stand apart.
    days = running.groupBy("account_id", "day").agg(
        F.sum("risk_change").alias("risk"), F.sum("positions_change").alias("positions"), F.min("fewest").alias("fewest"),
        F.max(F.when(F.col("positions") > F.col("fewest"), top)).alias("above"),
        F.max(F.when(F.col("positions") == F.col("fewest"), top)).alias("lowest"),
    )
    by_day = Window.partitionBy("account_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(
        "account_id", F.array("above", "lowest").alias("tops"),
        F.coalesce(F.sum("risk").over(by_day), F.lit(0)).alias("risk_before"),
        F.coalesce(F.sum("positions").over(by_day), F.lit(0)).alias("positions_before"),
    )
    tops = carried.select("account_id", "risk_before", "positions_before", F.explode("tops").alias("top"))
    total = tops.filter(F.col("top").isNotNull()).select(
        "account_id", "top.at", "top.earlier", (F.col("top.risk") + F.col("risk_before")).alias("risk"),
        (F.col("top.positions") + F.col("positions_before")).alias("positions"),
    )
    peak = total.filter("positions > 0").groupBy("account_id").agg(
        F.max_by(F.struct("risk", "at", "positions"), F.struct("risk", "earlier")).alias("peak")
    )
    return peak.select(
        "account_id", F.col("peak.risk").cast("double").alias("peak_risk_percent"), F.col("peak.at").alias("peak_at"), F.col("peak.positions").alias("positions")
    )
