"""Order-side and contract-size expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shares controlled by one listed option contract.
OPTION_MULTIPLIER = 100


def exit_side(side: Column) -> Column:
    """The side that closes a position: 'sell' for a 'buy' entry, else 'buy'."""
    return F.when(side == F.lit("buy"), F.lit("sell")).otherwise(F.lit("buy"))


def option_multiplier(is_options: Column, multiplier: int = OPTION_MULTIPLIER) -> Column:
    """Quantity multiplier: ``multiplier`` for option orders, 1 for stocks."""
    return F.when(is_options, F.lit(multiplier)).otherwise(F.lit(1))
