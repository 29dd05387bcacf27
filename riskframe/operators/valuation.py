"""Accounts valued day by day at the latest traded prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.numeric import finite, round2, utc_date
from riskframe.operators.trades import QTY, symbol_multiplier
from riskframe.session import checkpoint_root


def _traded_days(updates: DataFrame) -> DataFrame:
    """Per account, symbol and UTC date: units gained, money paid for them, and the last trade.

    An order trades once, at its first priced fill.
    """
    price = F.col("order.filled_avg_price")
    trade = F.struct("event_ts", "update_id", "order.symbol", "order.side", "order.qty", price.alias("price"))
    orders = (
        updates.filter((F.col("event") == "fill") & finite(price))
        .groupBy("account_id", F.col("order.id").alias("order_id"))
        .agg(F.min(trade).alias("trade"))
        .select("account_id", "trade.*")
    )
    units = F.when(F.col("side") == "sell", -F.col("qty")).otherwise(F.col("qty"))
    days = orders.groupBy("account_id", "symbol", utc_date(F.col("event_ts")).alias("date")).agg(
        F.sum(units.cast(QTY)).alias("units"),
        F.sum(units * F.col("price") * symbol_multiplier(F.col("symbol"))).alias("paid"),
        F.max(F.struct("event_ts", "update_id", "price")).alias("last"),
    )
    checkpoint_root(updates.sparkSession)
    return days.checkpoint()


def daily_account_profit(updates: DataFrame) -> DataFrame:
    """Each account's open symbols, their value and the profit so far, for every date from its first trade on.

    Holdings and prices are kept as stretches of days without a change. Where two overlap,
    their product is the value of each day, which is summed before it is exchanged. Only
    rows by day are ever put in order.
    """
    days = _traded_days(updates)
    end = F.date_add(days.select(F.max("date")).scalar(), 1)  # the day after the last one with a trade

    def until(*keys: str):
        return F.coalesce(F.lead("date").over(Window.partitionBy(*keys).orderBy("date")), end)

    def so_far(amount: str, *keys: str):
        return F.sum(amount).over(Window.partitionBy(*keys).orderBy("date").rowsBetween(Window.unboundedPreceding, 0))

    each_date = F.explode(F.sequence("date", F.date_sub("until", 1))).alias("as_of_date")
    closes = days.groupBy("symbol", "date").agg(F.max("last").getField("price").alias("price"))
    closes = closes.withColumn("until", until("symbol")).groupBy("symbol").agg(F.collect_list(F.struct("date", "until", "price")).alias("closes"))
    held = days.select(
        "account_id", "symbol", "date", until("account_id", "symbol").alias("until"), so_far("units", "account_id", "symbol").alias("held")
    ).filter("held <> 0")
    overlap = F.transform(
        F.filter("closes", lambda c: (c["date"] < F.col("until")) & (c["until"] > F.col("date"))),
        lambda c: F.struct(F.greatest(c["date"], "date").alias("date"), F.least(c["until"], "until").alias("until"), c["price"].alias("price")),
    )
    worth = F.col("held").cast("double") * F.col("price") * symbol_multiplier(F.col("symbol"))
    values = (
        held.join(closes, "symbol")
        .select("account_id", "symbol", "held", F.inline(overlap))
        .select("account_id", each_date, F.lit(1).alias("open"), worth.alias("value"), F.lit(0.0).alias("paid"))
    )
    paid = (
        days.groupBy("account_id", "date").agg(F.sum("paid").alias("paid"))
        .select("account_id", "date", until("account_id").alias("until"), so_far("paid", "account_id").alias("paid"))
        .select("account_id", each_date, F.lit(0).alias("open"), F.lit(0.0).alias("value"), "paid")
    )
    totals = values.union(paid).groupBy("account_id", "as_of_date").agg(*(F.sum(c).alias(c) for c in ("open", "value", "paid")))
    return totals.select(
        "account_id", "as_of_date",
        F.col("open").alias("open_symbols"),
        # Adding zero turns a negative zero into a plain one.
        (round2(F.col("value")) + F.lit(0.0)).alias("holdings_value"),
        (round2(F.col("value") - F.col("paid")) + F.lit(0.0)).alias("profit"),
    )
