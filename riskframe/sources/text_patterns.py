"""Regular expressions shared by the Spark ticket parser and its reference SQL."""

from riskframe.functions.text import NUMBER_PATTERN, TOKEN_PATTERN

# The number syntax without anchors, for engines that match the whole text.
NUMBER_REGEX_BODY = NUMBER_PATTERN.removeprefix("^").removesuffix("$")

__all__ = ["NUMBER_PATTERN", "NUMBER_REGEX_BODY", "TOKEN_PATTERN"]
