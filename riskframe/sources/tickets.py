"""Bulk ingestion of typed order tickets ``SYMBOL side stop entry``.

Each line is split on runs of Unicode white space. A ticket needs exactly four
tokens (``bad_arity``), a side of exactly 'buy' or 'sell' (``bad_side``; case
counts) and two plain decimal numbers (``bad_number``); the first failure wins.
With four tokens the symbol is upper-cased and each price is its value or null
when it fails; other token counts leave all four fields null. Tickets are
always stock intents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.text import NUMBER_PATTERN, tokens

TICKET_COLUMNS = [
    "intent_id",
    "account_id",
    "symbol",
    "side",
    "stop_loss_price",
    "entry_price",
    "is_options",
    "reject_reason",
]


def ingest_tickets(lines: DataFrame) -> DataFrame:
    """Parse ticket lines into typed stock intents with a ``reject_reason``."""
    toks = tokens(F.col("line"))
    four = F.size(F.col("_tok")) == 4
    side = F.get(F.col("_tok"), 1)
    stop_txt = F.get(F.col("_tok"), 2)
    entry_txt = F.get(F.col("_tok"), 3)
    stop_ok = stop_txt.rlike(NUMBER_PATTERN)
    entry_ok = entry_txt.rlike(NUMBER_PATTERN)
    reason = (
        F.when(~four, F.lit("bad_arity"))
        .when(~side.isin("buy", "sell"), F.lit("bad_side"))
        .when(~stop_ok | ~entry_ok, F.lit("bad_number"))
    )
    return (
        lines.select("intent_id", "account_id", toks.alias("_tok"))
        .select(
            "intent_id",
            "account_id",
            F.when(four, F.upper(F.get(F.col("_tok"), 0))).alias("symbol"),
            F.when(four, side).alias("side"),
            F.when(four & stop_ok, stop_txt.try_cast("double")).alias("stop_loss_price"),
            F.when(four & entry_ok, entry_txt.try_cast("double")).alias("entry_price"),
            F.lit(False).alias("is_options"),
            reason.alias("reject_reason"),
        )
    )
