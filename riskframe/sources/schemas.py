"""Declared schemas of the input tables and of the shared outputs.

Every scan uses one of these, so a changed export fails fast instead of
being silently re-inferred. Broker numbers that arrive as text (equity,
position values) are declared as strings here and cast by the scan
helpers in ``riskframe.sources.tables``.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _D, _L, _B = T.StringType(), T.DoubleType(), T.LongType(), T.BooleanType()
_TS, _DT = T.TimestampType(), T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ACCOUNTS = _struct(
    ("account_id", _L),
    ("account_nr", _S),
    ("account_currency", _S),
    ("is_paper", _B),
    ("equity", _S),
    ("risk_percent_input", _D),
    ("risk_reward_input", _D),
)

TICKET_LINES = _struct(("intent_id", _L), ("account_id", _L), ("line", _S))

ORDER_INTENTS = _struct(
    ("intent_id", _L),
    ("account_id", _L),
    ("symbol", _S),
    ("side", _S),
    ("stop_loss_price", _D),
    ("entry_price", _D),
    ("is_options", _B),
    ("created_at", _TS),
)

ORDER_ACKS = _struct(
    ("intent_id", _L), ("order_id", _S), ("error_text", _S), ("acked_at", _TS)
)

UPDATE_ORDER = _struct(
    ("id", _S),
    ("symbol", _S),
    ("side", _S),
    ("type", _S),
    ("qty", _D),
    ("status", _S),
    ("limit_price", _D),
    ("stop_price", _D),
    ("filled_avg_price", _D),
    ("position_intent", _S),
)

TRADE_UPDATES = _struct(
    ("update_id", _L),
    ("account_id", _L),
    ("event_ts", _TS),
    ("event", _S),
    ("order", UPDATE_ORDER),
)

ORDER_REPLACEMENTS = _struct(
    ("replacement_id", _L),
    ("account_id", _L),
    ("replaced_at", _TS),
    ("old_order_id", _S),
    ("new_order_id", _S),
    ("qty", _D),
    ("limit_price", _D),
    ("stop_price", _D),
)

ORDER_LEG = _struct(
    ("symbol", _S),
    ("side", _S),
    ("qty", _D),
    ("limit_price", _D),
    ("stop_price", _D),
    ("type", _S),
    ("time_in_force", _S),
)

BROKER_ORDERS = _struct(
    ("account_id", _L),
    ("order_id", _S),
    ("symbol", _S),
    ("side", _S),
    ("qty", _D),
    ("limit_price", _D),
    ("stop_price", _D),
    ("type", _S),
    ("time_in_force", _S),
    ("order_class", _S),
    ("status", _S),
    ("submitted_at", _TS),
    ("legs", T.ArrayType(ORDER_LEG, True)),
)

POSITIONS = _struct(
    ("account_id", _L),
    ("symbol", _S),
    ("qty", _S),
    ("avg_entry_price", _S),
    ("market_value", _S),
    ("cost_basis", _S),
    ("unrealized_pl", _S),
)

CHAIN_REQUESTS = _struct(
    ("request_id", _L),
    ("account_id", _L),
    ("as_of_date", _DT),
    ("underlying_symbol", _S),
    ("option_type", _S),
    ("underlying_price", _D),
    ("selected_expiry", _DT),
    ("selected_strike", _D),
    ("stop_loss_price", _D),
    ("entry_price", _D),
)

OPTION_CONTRACTS = _struct(
    ("source_seq", _L),
    ("symbol", _S),
    ("underlying_symbol", _S),
    ("type", _S),
    ("expiration_date", _DT),
    ("strike_price", _D),
)

INPUTS: dict[str, T.StructType] = {
    "accounts": ACCOUNTS,
    "ticket_lines": TICKET_LINES,
    "order_intents": ORDER_INTENTS,
    "order_acks": ORDER_ACKS,
    "trade_updates": TRADE_UPDATES,
    "order_replacements": ORDER_REPLACEMENTS,
    "broker_orders": BROKER_ORDERS,
    "positions": POSITIONS,
    "chain_requests": CHAIN_REQUESTS,
    "option_contracts": OPTION_CONTRACTS,
}

# Column order of every order request (entries and exits) in the outbox.
ORDER_REQUEST_SCHEMA = (
    "account_id long, intent_id long, role string, symbol string, side string, qty long, type string, "
    "order_class string, time_in_force string, limit_price double, stop_price double"
)
ORDER_REQUEST_COLUMNS = [
    "account_id",
    "intent_id",
    "role",
    "symbol",
    "side",
    "qty",
    "type",
    "order_class",
    "time_in_force",
    "limit_price",
    "stop_price",
]

# Column order of the pending-order book.
PENDING_COLUMNS = [
    "account_id",
    "order_id",
    "intent_id",
    "symbol",
    "side",
    "qty",
    "stop_loss_price",
    "take_profit_price",
    "is_options",
    "account_value",
]

# Column order of the plans produced by order planning.
PLAN_COLUMNS = [
    "intent_id",
    "account_id",
    "symbol",
    "side",
    "stop_loss_price",
    "entry_price",
    "is_options",
    "account_value",
    "risk_amount",
    "risk_reward",
    "price_delta",
    "qty",
    "take_profit_price",
    "reject_reason",
]
