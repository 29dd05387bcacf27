"""Numeric column expressions.

Prices and money are binary doubles. Rounding must agree with rounding the
exact stored double (as Python's ``round`` does), which neither ``round``
nor ``bround`` in Spark SQL do for cents: they round the shortest decimal
rendering, so 2.675 (stored just below 2.675) would become 2.68.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**63 as a double: the first value that no longer fits a BIGINT.
BIGINT_LIMIT = 9.223372036854775807e18

_MICROS_PER_DAY = 86_400_000_000


def round2(col: Column) -> Column:
    """Round a double to cents on its exact binary value, halves to even.

    ``format_number`` with a pattern formats through ``java.text.DecimalFormat``,
    which rounds the exact double with HALF_EVEN, so 10.075 (stored as
    10.07499...) gives 10.07 and the exact tie 100.625 gives 100.62. The text
    is read back as a double; non-finite input gives null.
    """
    return F.call_function("format_number", col, F.lit("0.00")).try_cast("double")


def round_half_even(col: Column) -> Column:
    """Round a double to the nearest integer, halves to even (still a double)."""
    return F.rint(col)


def finite(col: Column) -> Column:
    """True when a double is set and neither NaN nor infinite.

    Spark orders NaN above every number, so ``abs(x) < inf`` is false for NaN
    and for both infinities; null input gives false.
    """
    return F.coalesce(F.abs(col) < F.lit(float("inf")), F.lit(False))


def safe_divide(num: Column, den: Column) -> Column:
    """Division that yields null on a zero divisor, even with ANSI mode on."""
    return F.try_divide(num, den)


def parse_broker_number(col: Column) -> Column:
    """Read broker decimal text (optional sign, any number of decimals) as a double.

    Surrounding spaces are trimmed; null, empty or unreadable text gives null.
    """
    return F.trim(col).try_cast("double")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(float(_MICROS_PER_DAY))).cast("int")
    return F.date_from_unix_date(days)
