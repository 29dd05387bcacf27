"""Order planning: validate trade ideas, size them to a risk budget, set targets.

A plan is sized so that being stopped out loses about the account's risk
amount: ``qty = round((risk_amount / |entry - stop|) / mult)``, where ``mult``
is the option multiplier for options and 1 for stocks. Rounding goes to the
nearest integer with halves to even, so a plan can risk slightly more than
its budget. The target sits ``risk_reward`` stop distances beyond the entry.

Every intent yields exactly one plan row. A rejected intent keeps its budget
columns (when the account is known) and gets the first reason that applies,
in this order: ``bad_side``, ``bad_number``, ``stop_wrong_side``,
``unknown_account``, ``zero_delta``, ``non_positive_qty`` and ``bad_number``
for a quantity beyond BIGINT. A reason set earlier (for example by ticket
parsing) is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.numeric import (
    BIGINT_LIMIT,
    finite,
    parse_broker_number,
    round2,
    round_half_even,
    safe_divide,
)
from riskframe.functions.orders import OPTION_MULTIPLIER, option_multiplier
from riskframe.sources.schemas import ORDER_REQUEST_COLUMNS, PLAN_COLUMNS

DEFAULT_RISK_PERCENT = 0.25
DEFAULT_RISK_REWARD = 5.0
VALID_SIDES = ("buy", "sell")
_PRIOR = "_prior_reason"


def risk_budgets(
    accounts: DataFrame,
    default_risk_percent: float = DEFAULT_RISK_PERCENT,
    default_risk_reward: float = DEFAULT_RISK_REWARD,
) -> DataFrame:
    """One budget row per account.

    ``account_value`` is the equity text as a number (empty or null is 0);
    ``risk_pct`` is the percent input (null means the default) as a fraction;
    ``risk_reward`` defaults likewise; ``risk_amount = risk_pct * account_value``.
    ``risk_percent`` keeps the percent itself for comparisons after a fill.
    """
    value = F.coalesce(parse_broker_number(F.col("equity")), F.lit(0.0))
    percent = F.coalesce(F.col("risk_percent_input"), F.lit(float(default_risk_percent)))
    pct = percent / F.lit(100.0)
    return accounts.select(
        "account_id",
        value.alias("account_value"),
        pct.alias("risk_pct"),
        F.coalesce(F.col("risk_reward_input"), F.lit(float(default_risk_reward))).alias(
            "risk_reward"
        ),
        (pct * value).alias("risk_amount"),
        percent.alias("risk_percent"),
    )


def distinct_intents(intents: DataFrame) -> DataFrame:
    """Collapse redelivered intents: copies share an ``intent_id`` and are identical."""
    return intents.dropDuplicates(["intent_id"])


def validation_reason(side=None, stop=None, entry=None):
    """First validation failure of an intent, or null when it may be sized.

    The side must be exactly 'buy' or 'sell'; both prices must be finite; a buy
    needs entry >= stop and a sell entry <= stop (equal prices pass).
    """
    side = F.col("side") if side is None else side
    stop = F.col("stop_loss_price") if stop is None else stop
    entry = F.col("entry_price") if entry is None else entry
    wrong_side = ((side == "buy") & (entry < stop)) | ((side == "sell") & (entry > stop))
    return (
        F.when(~F.coalesce(side.isin(*VALID_SIDES), F.lit(False)), F.lit("bad_side"))
        .when(~finite(stop) | ~finite(entry), F.lit("bad_number"))
        .when(wrong_side, F.lit("stop_wrong_side"))
    )


def validate_intents(intents: DataFrame) -> DataFrame:
    """Add ``reject_reason`` from side and stop placement (accounts not checked)."""
    return intents.withColumn("reject_reason", validation_reason())


def _with_prior_reason(intents: DataFrame) -> DataFrame:
    if "reject_reason" in intents.columns:
        return intents.withColumnRenamed("reject_reason", _PRIOR)
    return intents.withColumn(_PRIOR, F.lit(None).cast("string"))


def size_positions(
    intents: DataFrame, budgets: DataFrame, multiplier: int = OPTION_MULTIPLIER
) -> DataFrame:
    """Attach each intent's account budget and size it.

    Adds ``account_value``, ``risk_amount``, ``risk_reward``, ``risk_percent``,
    ``price_delta`` (null unless both prices are finite), ``qty`` (null when
    rejected) and ``reject_reason``. The account join is a left equi-join, so
    Spark may broadcast the budgets when their measured size is small and
    falls back to a shuffle join otherwise; adaptive execution splits the
    partition of a hot account.
    """
    prepared = _with_prior_reason(intents).withColumn("_validation", validation_reason())
    known = budgets.withColumn("_account_found", F.lit(True))
    joined = prepared.join(known, "account_id", "left")

    both_finite = finite(F.col("stop_loss_price")) & finite(F.col("entry_price"))
    delta = F.when(both_finite, F.abs(F.col("entry_price") - F.col("stop_loss_price")))
    mult = option_multiplier(F.col("is_options"), multiplier)
    raw_qty = safe_divide(safe_divide(F.col("risk_amount"), F.col("price_delta")), mult)
    rounded = round_half_even(raw_qty)

    reason = F.coalesce(
        F.col(_PRIOR),
        F.col("_validation"),
        F.when(F.col("_account_found").isNull(), F.lit("unknown_account"))
        .when(F.col("price_delta") == 0, F.lit("zero_delta"))
        .when(F.col("_qty_d") < 1, F.lit("non_positive_qty"))
        .when(~(F.col("_qty_d") < F.lit(BIGINT_LIMIT)), F.lit("bad_number")),
    )
    return (
        joined.withColumn("price_delta", delta)
        .withColumn("_qty_d", rounded)
        .withColumn("reject_reason", reason)
        .withColumn(
            "qty",
            F.when(F.col("reject_reason").isNull(), F.col("_qty_d").try_cast("long")),
        )
        .drop("_qty_d", "_validation", "_account_found", _PRIOR)
    )


def profit_targets(sized: DataFrame) -> DataFrame:
    """Add ``take_profit_price`` to accepted plans; rejects get null.

    Buy: ``round2(entry + delta * risk_reward)``; sell:
    ``round2(entry - delta * risk_reward)``. Targets are never repriced and can
    be negative for a short.
    """
    step = F.col("price_delta") * F.col("risk_reward")
    target = F.when(
        F.col("side") == "buy", round2(F.col("entry_price") + step)
    ).otherwise(round2(F.col("entry_price") - step))
    return sized.withColumn(
        "take_profit_price", F.when(F.col("reject_reason").isNull(), target)
    )


def plan_intents(
    intents: DataFrame,
    budgets: DataFrame,
    multiplier: int = OPTION_MULTIPLIER,
) -> DataFrame:
    """Plan already-distinct intents: size against ``budgets``, then set targets.

    Keeps extra columns (such as ``risk_percent``) for downstream jobs; use
    ``plan_columns`` for the published plan shape.
    """
    return profit_targets(size_positions(intents, budgets, multiplier))


def plan_orders(
    intents: DataFrame,
    accounts: DataFrame,
    multiplier: int = OPTION_MULTIPLIER,
    default_risk_percent: float = DEFAULT_RISK_PERCENT,
    default_risk_reward: float = DEFAULT_RISK_REWARD,
) -> DataFrame:
    """One plan per distinct intent: budget, validation, size and target.

    Returns the published plan columns plus ``risk_percent``.
    """
    budgets = risk_budgets(accounts, default_risk_percent, default_risk_reward)
    planned = plan_intents(distinct_intents(intents), budgets, multiplier)
    return planned.select(*PLAN_COLUMNS, "risk_percent")


def plan_columns(plans: DataFrame) -> DataFrame:
    """Project plans to the published plan columns."""
    return plans.select(*PLAN_COLUMNS)


def accepted(plans: DataFrame) -> DataFrame:
    """Plans with no reject reason."""
    return plans.filter(F.col("reject_reason").isNull())


def rejected(plans: DataFrame) -> DataFrame:
    """Plans with a reject reason."""
    return plans.filter(F.col("reject_reason").isNotNull())


def entry_orders(plans: DataFrame) -> DataFrame:
    """One market entry request per accepted plan, on the intent's side.

    Stocks are good until cancelled ('gtc'); options are day orders. No price
    is sent: the stop and entry only size the order.
    """
    return accepted(plans).select(
        "account_id",
        "intent_id",
        F.lit("entry").alias("role"),
        "symbol",
        "side",
        "qty",
        F.lit("market").alias("type"),
        F.lit(None).cast("string").alias("order_class"),
        F.when(F.col("is_options"), F.lit("day")).otherwise(F.lit("gtc")).alias("time_in_force"),
        F.lit(None).cast("double").alias("limit_price"),
        F.lit(None).cast("double").alias("stop_price"),
    ).select(*ORDER_REQUEST_COLUMNS)


def budget_overshoot(plans: DataFrame, multiplier: int = OPTION_MULTIPLIER) -> DataFrame:
    """Accepted plans whose rounded quantity risks more than the budget at the stop."""
    planned_risk = F.col("qty") * F.col("price_delta") * option_multiplier(
        F.col("is_options"), multiplier
    )
    return (
        accepted(plans)
        .withColumn("planned_risk", planned_risk)
        .filter(F.col("planned_risk") > F.col("risk_amount"))
        .select(
            "intent_id",
            "account_id",
            "qty",
            "risk_amount",
            "planned_risk",
            (F.col("planned_risk") - F.col("risk_amount")).alias("overshoot"),
        )
    )


def reject_summary(plans: DataFrame) -> DataFrame:
    """Rejected intents counted per account and reason.

    The rejects are dealt anew, so that the join before may split a busy account
    over several tasks.
    """
    return (
        rejected(plans)
        .select("account_id", "reject_reason")
        .repartition("account_id", "reject_reason")
        .groupBy("account_id", "reject_reason")
        .agg(F.count(F.lit(1)).alias("intents"))
    )
