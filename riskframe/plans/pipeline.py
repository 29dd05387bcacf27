"""One data folder's derived frames, built once and shared by every query.

The frames are lazy DataFrames; sharing the objects lets Spark reuse
identical exchanges inside one plan. The three sources of accepted plans
(stock intents, typed tickets and resolved option-chain requests) have
disjoint intent ids, so their union keys the pending book directly.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.orders import OPTION_MULTIPLIER
from riskframe.operators import chains, fills, planning, updates
from riskframe.sources.schemas import PLAN_COLUMNS
from riskframe.sources.tables import Tables
from riskframe.sources.tickets import ingest_tickets

PLAN_CARRY = [*PLAN_COLUMNS, "risk_percent"]


class TradingData:
    """Typed inputs and derived frames of one data folder."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        multiplier: int = OPTION_MULTIPLIER,
        horizon_days: int = chains.HORIZON_DAYS,
        strike_low: float = chains.STRIKE_LOW,
        strike_high: float = chains.STRIKE_HIGH,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.tables = Tables(spark, data_dir)
        self.multiplier = multiplier
        self.horizon_days = horizon_days
        self.strike_low = strike_low
        self.strike_high = strike_high

    # ---- planning -------------------------------------------------------
    @cached_property
    def budgets(self) -> DataFrame:
        return planning.risk_budgets(self.tables.accounts)

    @cached_property
    def intents(self) -> DataFrame:
        return planning.distinct_intents(self.tables.order_intents)

    @cached_property
    def stock_plans(self) -> DataFrame:
        planned = planning.plan_intents(self.intents, self.budgets, self.multiplier)
        return planned.select(*PLAN_CARRY)

    @cached_property
    def ticket_intents(self) -> DataFrame:
        return ingest_tickets(self.tables.ticket_lines)

    @cached_property
    def ticket_plans(self) -> DataFrame:
        planned = planning.plan_intents(self.ticket_intents, self.budgets, self.multiplier)
        return planned.select(*PLAN_CARRY)

    # ---- option chains ----------------------------------------------------
    @cached_property
    def screened(self) -> DataFrame:
        return chains.screen_chains(
            self.tables.chain_requests,
            self.tables.option_contracts,
            self.horizon_days,
            self.strike_low,
            self.strike_high,
        )

    @cached_property
    def candidates(self) -> DataFrame:
        return chains.candidates(self.screened)

    @cached_property
    def strike_choices(self) -> DataFrame:
        return chains.strike_choices(self.screened)

    @cached_property
    def resolutions(self) -> DataFrame:
        return chains.resolve_contracts(self.tables.chain_requests, self.strike_choices)

    @cached_property
    def option_intents(self) -> DataFrame:
        return chains.option_intents(self.strike_choices)

    @cached_property
    def option_plans(self) -> DataFrame:
        planned = planning.plan_intents(self.option_intents, self.budgets, self.multiplier)
        return planned.select(*PLAN_CARRY)

    # ---- pending book and fills ------------------------------------------
    @cached_property
    def all_intents(self) -> DataFrame:
        """Stock intents, typed tickets and resolved option requests together."""
        no_reason = F.lit(None).cast("string").alias("reject_reason")
        cols = ["intent_id", "account_id", "symbol", "side", "stop_loss_price", "entry_price",
                "is_options"]
        return (
            self.intents.select(*cols, no_reason)
            .unionByName(self.ticket_intents.select(*cols, "reject_reason"))
            .unionByName(self.option_intents.select(*cols, no_reason))
        )

    @cached_property
    def accepted_plans(self) -> DataFrame:
        """Accepted plans of all three sources, sized with one budget join."""
        planned = planning.plan_intents(self.all_intents, self.budgets, self.multiplier)
        return planning.accepted(planned.select(*PLAN_CARRY))

    @cached_property
    def acks(self) -> DataFrame:
        return fills.distinct_acks(self.tables.order_acks)

    @cached_property
    def pending(self) -> DataFrame:
        return fills.pending_orders(self.accepted_plans, self.tables.order_acks)

    @cached_property
    def opening_fills(self) -> DataFrame:
        return fills.opening_fills(self.tables.trade_updates)

    @cached_property
    def classified(self) -> DataFrame:
        return fills.match_fills(self.opening_fills, self.pending)

    @cached_property
    def matched(self) -> DataFrame:
        return fills.matched(self.classified)

    @cached_property
    def unfilled(self) -> DataFrame:
        return fills.unfilled_orders(self.pending, self.classified)

    # ---- update log -------------------------------------------------------
    @cached_property
    def order_status(self) -> DataFrame:
        return updates.order_status_latest(self.tables.trade_updates)

    def all_entry_orders(self) -> DataFrame:
        """Entry requests of every accepted plan: stocks, tickets and options."""
        return planning.entry_orders(self.accepted_plans)

    def acked_intents(self) -> DataFrame:
        """Distinct acks as (intent_id, order_id, has_order)."""
        return self.acks.select(
            "intent_id", "order_id", F.col("order_id").isNotNull().alias("has_order")
        )
