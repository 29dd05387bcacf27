"""Fill queries: the pending book, matching, risk, exits and fill analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import backtest, exits, fills, planning, trades, valuation
from riskframe.plans.pipeline import TradingData


def record_pending_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted, acknowledged plans keyed by broker order id."""
    return fills.pending_columns(TradingData(spark, data_dir).pending)


def ack_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted plans against acks: acked, failed, missing_ack or ack_without_plan."""
    d = TradingData(spark, data_dir)
    plans = d.accepted_plans.select("intent_id", F.lit(True).alias("_plan"))
    acks = d.acked_intents().withColumn("_ack", F.lit(True))
    joined = plans.join(acks, "intent_id", "full_outer")
    status = (
        F.when(F.col("_plan").isNull(), F.lit("ack_without_plan"))
        .when(F.col("_ack").isNull(), F.lit("missing_ack"))
        .when(F.col("has_order"), F.lit("acked"))
        .otherwise(F.lit("failed"))
    )
    return joined.select("intent_id", status.alias("status"), "order_id")


def opening_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill events that open a position, one per update."""
    return TradingData(spark, data_dir).opening_fills.drop("filled_qty")


def match_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every opening fill classified as matched, unknown, unpriced or duplicate."""
    return TradingData(spark, data_dir).classified.select(
        "update_id", "account_id", "order_id", "match_status"
    )


def fill_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of account value at risk for each newly opened position."""
    d = TradingData(spark, data_dir)
    return fills.risk_records(d.matched, d.multiplier)


def stock_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-or-stop pair and plain stop for each newly filled stock position."""
    return fills.stock_exits(TradingData(spark, data_dir).matched)


def option_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """One day stop for each newly filled option position."""
    return fills.option_exits(TradingData(spark, data_dir).matched)


def exit_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """All protective exits of newly opened positions, stocks and options together."""
    return fills.exit_orders(TradingData(spark, data_dir).matched)


def limit_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take-profit limit orders for every pending stock order."""
    return fills.limit_orders(TradingData(spark, data_dir).pending)


def unfilled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending orders that no opening fill has consumed."""
    return fills.pending_columns(TradingData(spark, data_dir).unfilled)


def process_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every opening fill with its match status and, when matched, its risk."""
    d = TradingData(spark, data_dir)
    return fills.fill_report(d.classified, d.multiplier)


def fill_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening fills that got no exits: unknown, unpriced or duplicate."""
    return (
        process_fills(spark, data_dir)
        .filter(F.col("match_status") != "matched")
        .select(
            "update_id", "account_id", "order_id", "symbol", "event_ts", "fill_price",
            "match_status",
        )
    )


def fill_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched fill price against the plan's indicative entry price."""
    return fills.slippage(TradingData(spark, data_dir).matched)


def fill_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds from each entry's acknowledgement to its matched fill."""
    return fills.fill_latency(TradingData(spark, data_dir).matched)


def risk_log_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily total and largest risk taken per account."""
    d = TradingData(spark, data_dir)
    return fills.risk_log_daily(fills.risk_records(d.matched, d.multiplier))


def risk_budget_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """New positions whose risk at fill exceeds the account's planned percent."""
    d = TradingData(spark, data_dir)
    return fills.risk_budget_breaches(d.matched, d.multiplier)


def slippage_quantiles_approx(
    spark: SparkSession, data_dir: str, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median and 95th percentile of fill slippage per symbol.

    ``percentile_approx`` keeps a mergeable sketch per symbol, so a hot symbol
    is summarized map-side; its rank error is at most ``fills / accuracy``.
    """
    slip = fills.slippage(TradingData(spark, data_dir).matched).filter(
        F.col("slippage_percent").isNotNull()
    )
    q = F.percentile_approx("slippage_percent", [0.5, 0.95], accuracy)
    return slip.groupBy("symbol").agg(F.count(F.lit(1)).alias("fills"), q.alias("_q")).select(
        "symbol", "fills", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")
    )


def account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: trade ideas planned, accepted, rejected, submitted, failed, filled."""
    d = TradingData(spark, data_dir)
    # Only these trade ideas are counted, so orders of tickets and option requests needn't be matched.
    pending = fills.pending_orders(planning.accepted(d.stock_plans), d.tables.order_acks)
    matched = fills.matched(fills.match_fills(d.opening_fills, pending))
    filled = matched.select("intent_id", F.lit(True).alias("_filled"))
    rows = (
        d.stock_plans.select(
            "account_id", "intent_id", F.col("reject_reason").isNull().alias("_accepted")
        )
        .join(d.acked_intents().select("intent_id", "has_order"), "intent_id", "left")
        .join(filled, "intent_id", "left")
    )
    acc = F.col("_accepted")
    submitted = acc & F.coalesce(F.col("has_order"), F.lit(False))
    return rows.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("intents"),
        F.count(F.when(acc, 1)).alias("accepted"),
        F.count(F.when(~acc, 1)).alias("rejected"),
        F.count(F.when(submitted, 1)).alias("submitted"),
        F.count(F.when(acc & ~F.coalesce(F.col("has_order"), F.lit(True)), 1)).alias("failed"),
        F.count(F.when(submitted & F.col("_filled").isNotNull(), 1)).alias("filled"),
    )


def trade_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every opened position has earned so far."""
    return trades.trade_results(TradingData(spark, data_dir).tables.trade_updates)


def account_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win rate, deepest loss from a peak and reward reached, per account with closed trades."""
    d = TradingData(spark, data_dir)
    results = trades.trade_results(d.tables.trade_updates)
    return trades.account_performance(results, d.pending, d.tables.accounts, d.budgets)


def reconcile_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdings by the fill history against the broker's snapshot, where they differ."""
    t = TradingData(spark, data_dir).tables
    return trades.reconcile_positions(t.trade_updates, t.positions)


def peak_open_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most that each account ever had at risk at once."""
    d = TradingData(spark, data_dir)
    return exits.peak_open_risk(fills.risk_records(d.matched, d.multiplier), trades.trade_results(d.tables.trade_updates))


def follow_exit_replacements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order that stands in each protective exit's place now, and its stop."""
    t = TradingData(spark, data_dir).tables
    return exits.follow_replacements(t.trade_updates, t.order_replacements)


def backtest_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the stop and target of every accepted plan would have earned on the prices that followed it."""
    d = TradingData(spark, data_dir)
    plans = planning.accepted(planning.plan_intents(d.intents, d.budgets, d.multiplier))
    return backtest.backtest(plans, backtest.traded_prices(d.tables.trade_updates), multiplier=d.multiplier)


def daily_account_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's holdings and profit from day to day, open positions included."""
    return valuation.daily_account_profit(TradingData(spark, data_dir).tables.trade_updates)
