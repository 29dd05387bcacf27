"""Column expressions shared by the operators."""

from riskframe.functions.numeric import (
    BIGINT_LIMIT,
    finite,
    parse_broker_number,
    round2,
    round_half_even,
    safe_divide,
    utc_date,
)
from riskframe.functions.orders import exit_side, option_multiplier
from riskframe.functions.text import NUMBER_PATTERN, TOKEN_PATTERN, tokens

__all__ = [
    "BIGINT_LIMIT",
    "NUMBER_PATTERN",
    "TOKEN_PATTERN",
    "exit_side",
    "finite",
    "option_multiplier",
    "parse_broker_number",
    "round2",
    "round_half_even",
    "safe_divide",
    "tokens",
    "utc_date",
]
