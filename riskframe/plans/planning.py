"""Planning queries: budgets, stock plans, typed tickets and option-chain plans.

Each function takes a session and the folder holding the input tables and
returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import chains, planning
from riskframe.plans.pipeline import TradingData
from riskframe.sources.schemas import PLAN_COLUMNS
from riskframe.sources.tickets import TICKET_COLUMNS


def risk_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's value, risk fraction, reward ratio and money at risk per trade."""
    return TradingData(spark, data_dir).budgets.select(
        "account_id", "account_value", "risk_pct", "risk_reward", "risk_amount"
    )


def validate_intents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side and stop-placement check of every distinct trade idea."""
    d = TradingData(spark, data_dir)
    return planning.validate_intents(d.intents).select("intent_id", "reject_reason")


def size_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity of every valid trade idea, or why it cannot be sized."""
    plans = TradingData(spark, data_dir).stock_plans
    return plans.filter(planning.validation_reason().isNull()).select(
        "intent_id", "account_id", "risk_amount", "price_delta", "qty", "reject_reason"
    )


def profit_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take-profit price of every accepted stock or option intent."""
    plans = TradingData(spark, data_dir).stock_plans
    return planning.accepted(plans).select("intent_id", "take_profit_price")


def plan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """One plan per distinct trade idea: sized and targeted, or rejected with a reason."""
    return TradingData(spark, data_dir).stock_plans.select(*PLAN_COLUMNS)


def entry_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """One market entry request per accepted plan of ``order_intents``."""
    return planning.entry_orders(TradingData(spark, data_dir).stock_plans)


def plan_budget_overshoot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted plans whose rounded quantity risks more than the budget."""
    d = TradingData(spark, data_dir)
    return planning.budget_overshoot(d.stock_plans, d.multiplier)


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected trade ideas counted per account and reason."""
    return planning.reject_summary(TradingData(spark, data_dir).stock_plans)


def ingest_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed intents parsed from ticket lines, with the parse failure if any."""
    return TradingData(spark, data_dir).ticket_intents.select(*TICKET_COLUMNS)


def ticket_order_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market entry requests for tickets that parse and plan cleanly."""
    return planning.entry_orders(TradingData(spark, data_dir).ticket_plans)


def screen_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed contracts within each chain request's expiry and strike window."""
    return TradingData(spark, data_dir).screened.select(*chains.SCREEN_COLUMNS)


def chain_expiries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct screened expiries per chain request."""
    return chains.chain_expiries(TradingData(spark, data_dir).screened)


def chain_strikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct strikes at each chain request's chosen expiry."""
    return chains.chain_strikes(TradingData(spark, data_dir).candidates)


def nearest_strikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strike nearest the underlying price at each request's chosen expiry."""
    return chains.nearest_strikes(TradingData(spark, data_dir).strike_choices)


def resolve_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every chain request resolved to one contract, or the reason it cannot be."""
    return TradingData(spark, data_dir).resolutions.select(
        "request_id", "status", "expiration_date", "strike_price", "symbol", "source_seq"
    )


def chain_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain requests and accounts per underlying and resolution status."""
    return chains.chain_request_outcomes(TradingData(spark, data_dir).resolutions)


def contract_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listed contract symbol, repeats from overlapping pages removed."""
    return chains.contract_catalog(TradingData(spark, data_dir).tables.option_contracts)


def plan_option_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sized buy plans for chain requests that resolve to a contract."""
    return TradingData(spark, data_dir).option_plans.select(*PLAN_COLUMNS)


def option_order_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day market entry requests for accepted option plans."""
    return planning.entry_orders(TradingData(spark, data_dir).option_plans)


def unresolved_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain requests that did not resolve, with their status."""
    res = TradingData(spark, data_dir).resolutions
    return res.filter(F.col("status") != "resolved").select(
        "request_id", "account_id", "status", "expiration_date", "strike_price"
    )
