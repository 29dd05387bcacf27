"""Ticket text expressions: tokens and number syntax."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One token is a run of characters that are not Unicode white space. The
# class lists the White_Space code points: tab, line feed, vertical tab, form
# feed, carriage return, space, next line, no-break space, ogham space mark,
# en quad through hair space, line and paragraph separators, narrow no-break
# space, medium mathematical space and ideographic space. It is spelled out
# so that Java regular expressions and RE2 (DuckDB) agree on it.
TOKEN_PATTERN = (
    r"[^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
)

# A ticket price: optional sign, ASCII digits with at most one decimal point
# and at least one digit, optional exponent. Rejects '1d', '1,000.5', '1_000',
# 'nan', 'inf', '--5' and full-width digits, which a plain cast would accept
# or misread.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def tokens(line: Column) -> Column:
    """Split text on runs of white space; leading or trailing space gives no token."""
    return F.regexp_extract_all(line, F.lit(TOKEN_PATTERN), 0)
