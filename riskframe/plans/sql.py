"""Reference SQL (DuckDB dialect) stating what the named queries return.

These are tests of the Spark plans, written independently of them: each
constant is one SELECT over views named after the input tables
(``accounts``, ``order_intents``, ...). Cents use ``printf('%.2f', x)``, which
rounds the exact double like Python's ``round``; quantities use
``round_even``. Divisors are guarded because DuckDB divides doubles by zero
to infinity. Approximate queries have exact counterparts here, which tests
compare within the allowed error.
"""

from __future__ import annotations

from riskframe.sources.text_patterns import NUMBER_REGEX_BODY, TOKEN_PATTERN

_BIGINT_LIMIT = "9.223372036854775807e18"

_BUDGETS = """
budgets AS (
  SELECT account_id,
         coalesce(TRY_CAST(trim(equity) AS DOUBLE), 0.0::DOUBLE) AS account_value,
         coalesce(risk_percent_input, 0.25::DOUBLE) / 100.0::DOUBLE AS risk_pct,
         coalesce(risk_reward_input, 5.0::DOUBLE) AS risk_reward,
         coalesce(risk_percent_input, 0.25::DOUBLE) AS risk_percent
  FROM accounts
),
budget AS (
  SELECT account_id, account_value, risk_pct, risk_reward, risk_percent,
         risk_pct * account_value AS risk_amount
  FROM budgets
)"""


def _plan_ctes(name: str, source: str) -> str:
    """CTEs ``{name}`` planning the intents of ``source`` (which may carry a prior_reason)."""
    return f"""
{name}_v AS (
  SELECT i.*,
    CASE WHEN i.side IS NULL OR i.side NOT IN ('buy', 'sell') THEN 'bad_side'
         WHEN NOT (coalesce(isfinite(i.stop_loss_price), false)
                   AND coalesce(isfinite(i.entry_price), false)) THEN 'bad_number'
         WHEN (i.side = 'buy' AND i.entry_price < i.stop_loss_price)
           OR (i.side = 'sell' AND i.entry_price > i.stop_loss_price) THEN 'stop_wrong_side'
    END AS v_reason,
    CASE WHEN coalesce(isfinite(i.stop_loss_price), false) AND coalesce(isfinite(i.entry_price), false)
         THEN abs(i.entry_price - i.stop_loss_price) END AS price_delta
  FROM {source} i
),
{name}_s AS (
  SELECT v.*, b.account_value, b.risk_amount, b.risk_reward, b.risk_percent,
         b.account_id IS NOT NULL AS found,
         CASE WHEN v.price_delta > 0 THEN
           round_even((b.risk_amount / v.price_delta) / (CASE WHEN v.is_options THEN 100 ELSE 1 END), 0)
         END AS qty_d
  FROM {name}_v v LEFT JOIN budget b ON b.account_id = v.account_id
),
{name}_r AS (
  SELECT s.*,
    coalesce(s.prior_reason, s.v_reason,
      CASE WHEN NOT s.found THEN 'unknown_account'
           WHEN s.price_delta = 0 THEN 'zero_delta'
           WHEN s.qty_d < 1 THEN 'non_positive_qty'
           WHEN NOT (s.qty_d < {_BIGINT_LIMIT}) THEN 'bad_number' END) AS reject_reason
  FROM {name}_s s
),
{name} AS (
  SELECT intent_id, account_id, symbol, side, stop_loss_price, entry_price, is_options,
         account_value, risk_amount, risk_reward, price_delta,
         CASE WHEN reject_reason IS NULL THEN CAST(qty_d AS BIGINT) END AS qty,
         CASE WHEN reject_reason IS NULL THEN
           CASE WHEN side = 'buy' THEN printf('%.2f', entry_price + price_delta * risk_reward)
                ELSE printf('%.2f', entry_price - price_delta * risk_reward) END::DOUBLE
         END AS take_profit_price,
         reject_reason, risk_percent
  FROM {name}_r
)"""


_INTENTS = """
intents AS (
  SELECT intent_id, account_id, symbol, side, stop_loss_price, entry_price, is_options,
         NULL::VARCHAR AS prior_reason
  FROM order_intents
  QUALIFY row_number() OVER (PARTITION BY intent_id ORDER BY created_at) = 1
)"""

_TICKETS = f"""
ticket_tokens AS (
  SELECT intent_id, account_id, regexp_extract_all(line, '{TOKEN_PATTERN}') AS tok
  FROM ticket_lines
),
tickets AS (
  SELECT intent_id, account_id,
    CASE WHEN len(tok) = 4 THEN upper(tok[1]) END AS symbol,
    CASE WHEN len(tok) = 4 THEN tok[2] END AS side,
    CASE WHEN len(tok) = 4 AND regexp_full_match(tok[3], '{NUMBER_REGEX_BODY}')
         THEN TRY_CAST(tok[3] AS DOUBLE) END AS stop_loss_price,
    CASE WHEN len(tok) = 4 AND regexp_full_match(tok[4], '{NUMBER_REGEX_BODY}')
         THEN TRY_CAST(tok[4] AS DOUBLE) END AS entry_price,
    false AS is_options,
    CASE WHEN len(tok) <> 4 THEN 'bad_arity'
         WHEN tok[2] NOT IN ('buy', 'sell') THEN 'bad_side'
         WHEN NOT regexp_full_match(tok[3], '{NUMBER_REGEX_BODY}')
           OR NOT regexp_full_match(tok[4], '{NUMBER_REGEX_BODY}') THEN 'bad_number'
    END AS prior_reason
  FROM ticket_tokens
)"""

_SCREEN = """
screened AS (
  SELECT r.request_id, c.source_seq, c.symbol, c.expiration_date, c.strike_price,
         r.account_id, r.underlying_price, r.selected_expiry, r.selected_strike
  FROM chain_requests r
  JOIN option_contracts c
    ON c.underlying_symbol = upper(r.underlying_symbol)
   AND c.type = (CASE WHEN r.option_type = 'Call' THEN 'call' ELSE 'put' END)
   AND c.expiration_date >= r.as_of_date
   AND c.expiration_date <= r.as_of_date + 14
   AND c.strike_price >= r.underlying_price * 0.96::DOUBLE
   AND c.strike_price <= r.underlying_price * 1.04::DOUBLE
),
earliest AS (
  SELECT request_id, min(expiration_date) AS first_expiry FROM screened GROUP BY request_id
),
cands AS (
  SELECT s.* , coalesce(s.selected_expiry, e.first_expiry) AS chosen_expiry
  FROM screened s JOIN earliest e USING (request_id)
  WHERE s.expiration_date = coalesce(s.selected_expiry, e.first_expiry)
),
nearest AS (
  SELECT request_id, chosen_expiry, strike_price AS nearest_strike
  FROM cands
  QUALIFY row_number() OVER (
    PARTITION BY request_id ORDER BY abs(strike_price - underlying_price), strike_price) = 1
),
chosen AS (
  SELECT r.request_id, r.account_id, r.underlying_symbol, r.stop_loss_price, r.entry_price,
         e.request_id IS NOT NULL AS any_screened,
         CASE WHEN e.request_id IS NOT NULL THEN coalesce(r.selected_expiry, e.first_expiry) END
           AS expiration_date,
         CASE WHEN e.request_id IS NOT NULL THEN coalesce(r.selected_strike, n.nearest_strike) END
           AS strike_price
  FROM chain_requests r
  LEFT JOIN earliest e USING (request_id)
  LEFT JOIN nearest n USING (request_id)
),
listing AS (
  SELECT ch.request_id, arg_min(c.symbol, c.source_seq) AS symbol, min(c.source_seq) AS source_seq
  FROM chosen ch JOIN cands c
    ON c.request_id = ch.request_id AND c.strike_price = ch.strike_price
  GROUP BY ch.request_id
),
resolutions AS (
  SELECT ch.request_id,
         CASE WHEN NOT ch.any_screened THEN 'no_contracts'
              WHEN l.request_id IS NULL THEN 'selection_not_listed'
              ELSE 'resolved' END AS status,
         ch.expiration_date, ch.strike_price, l.symbol, l.source_seq,
         ch.account_id, ch.underlying_symbol, ch.stop_loss_price, ch.entry_price
  FROM chosen ch LEFT JOIN listing l USING (request_id)
),
option_intents AS (
  SELECT request_id AS intent_id, account_id, symbol, 'buy' AS side, stop_loss_price, entry_price,
         true AS is_options, NULL::VARCHAR AS prior_reason
  FROM resolutions WHERE status = 'resolved'
)"""

_ALL_PLANS = (
    "WITH "
    + _BUDGETS.strip()
    + ","
    + _INTENTS
    + ","
    + _TICKETS
    + ","
    + _SCREEN
    + ","
    + _plan_ctes("stock_plans", "intents")
    + ","
    + _plan_ctes("ticket_plans", "tickets")
    + ","
    + _plan_ctes("option_plans", "option_intents")
)

_PLAN_COLS = """intent_id, account_id, symbol, side, stop_loss_price, entry_price, is_options,
  account_value, risk_amount, risk_reward, price_delta, qty, take_profit_price, reject_reason"""

_REQUEST_COLS = """account_id, intent_id, role, symbol, side, qty, type, order_class, time_in_force,
  limit_price, stop_price"""


def _entries(plans: str, tif: str) -> str:
    return f"""
  SELECT account_id, intent_id, 'entry' AS role, symbol, side, qty, 'market' AS type,
         NULL::VARCHAR AS order_class, {tif} AS time_in_force,
         NULL::DOUBLE AS limit_price, NULL::DOUBLE AS stop_price
  FROM {plans} WHERE reject_reason IS NULL"""


_FILLS = """,
accepted_plans AS (
  SELECT * FROM stock_plans WHERE reject_reason IS NULL
  UNION ALL SELECT * FROM ticket_plans WHERE reject_reason IS NULL
  UNION ALL SELECT * FROM option_plans WHERE reject_reason IS NULL
),
acks AS (
  SELECT * FROM order_acks QUALIFY row_number() OVER (PARTITION BY intent_id ORDER BY acked_at) = 1
),
pending AS (
  SELECT p.account_id, a.order_id, p.intent_id, p.symbol, p.side, p.qty, p.stop_loss_price,
         p.take_profit_price, p.is_options, p.account_value,
         p.entry_price, a.acked_at, p.risk_percent
  FROM accepted_plans p JOIN acks a ON a.intent_id = p.intent_id
  WHERE a.order_id IS NOT NULL
),
ofills AS (
  SELECT update_id, account_id, "order".id AS order_id, "order".symbol AS symbol,
         "order".side AS side, event_ts, "order".filled_avg_price AS fill_price
  FROM trade_updates
  WHERE event = 'fill' AND "order".position_intent IN ('buy_to_open', 'sell_to_open')
  QUALIFY row_number() OVER (PARTITION BY update_id ORDER BY event_ts) = 1
),
classified AS (
  SELECT f.*, p.intent_id, p.symbol AS plan_symbol, p.side AS plan_side, p.qty,
         p.stop_loss_price, p.take_profit_price, p.is_options, p.account_value,
         p.entry_price, p.acked_at, p.risk_percent,
         CASE WHEN p.order_id IS NULL THEN 'unknown_order'
              WHEN f.fill_price IS NULL THEN 'no_fill_price'
              WHEN row_number() OVER (
                     PARTITION BY f.account_id, f.order_id, f.fill_price IS NULL
                     ORDER BY f.event_ts, f.update_id) = 1 THEN 'matched'
              ELSE 'duplicate_fill' END AS match_status
  FROM ofills f LEFT JOIN pending p ON p.account_id = f.account_id AND p.order_id = f.order_id
),
matched AS (
  SELECT *,
    CASE WHEN account_value <> 0 THEN
      printf('%.2f', abs(fill_price - stop_loss_price) * qty
                     * (CASE WHEN is_options THEN 100 ELSE 1 END) / account_value * 100)::DOUBLE
    END AS fill_risk_percent
  FROM classified WHERE match_status = 'matched'
),
risk AS (
  SELECT account_id, order_id, symbol, event_ts AS opened_at,
         CAST(timezone('UTC', event_ts) AS DATE) AS opened_date, fill_risk_percent
  FROM matched
),
exits AS (
  SELECT account_id, intent_id, 'exit_oco' AS role, plan_symbol AS symbol,
         CASE WHEN plan_side = 'buy' THEN 'sell' ELSE 'buy' END AS side,
         CAST(round_even(qty * 0.5::DOUBLE, 0) AS BIGINT) AS qty, 'limit' AS type,
         'oco' AS order_class, 'gtc' AS time_in_force,
         take_profit_price AS limit_price, stop_loss_price AS stop_price, is_options
  FROM matched WHERE NOT is_options AND round_even(qty * 0.5::DOUBLE, 0) > 0
  UNION ALL
  SELECT account_id, intent_id, 'exit_stop', plan_symbol,
         CASE WHEN plan_side = 'buy' THEN 'sell' ELSE 'buy' END,
         CASE WHEN is_options THEN qty ELSE qty - CAST(round_even(qty * 0.5::DOUBLE, 0) AS BIGINT) END,
         'stop', NULL::VARCHAR, CASE WHEN is_options THEN 'day' ELSE 'gtc' END,
         NULL::DOUBLE, stop_loss_price, is_options
  FROM matched
),
unfilled AS (
  SELECT p.* FROM pending p
  WHERE NOT EXISTS (SELECT 1 FROM matched m
                    WHERE m.account_id = p.account_id AND m.order_id = p.order_id)
),
slip AS (
  SELECT account_id, order_id, intent_id, plan_symbol AS symbol, plan_side AS side, entry_price,
         fill_price,
         CASE WHEN plan_side = 'buy' THEN fill_price - entry_price ELSE entry_price - fill_price END
           AS slippage
  FROM matched
)"""

_WITH_FILLS = _ALL_PLANS + _FILLS

_PENDING_COLS = """account_id, order_id, intent_id, symbol, side, qty, stop_loss_price,
  take_profit_price, is_options, account_value"""

# ---- planning ------------------------------------------------------------

RISK_BUDGETS_SQL = f"""WITH {_BUDGETS.strip()}
SELECT account_id, account_value, risk_pct, risk_reward, risk_amount FROM budget"""

VALIDATE_INTENTS_SQL = _ALL_PLANS + """
SELECT intent_id, v_reason AS reject_reason FROM stock_plans_v"""

SIZE_POSITIONS_SQL = _ALL_PLANS + """
SELECT intent_id, account_id, risk_amount, price_delta, qty, reject_reason
FROM stock_plans p
WHERE intent_id IN (SELECT intent_id FROM stock_plans_v WHERE v_reason IS NULL)"""

PROFIT_TARGETS_SQL = _ALL_PLANS + """
SELECT intent_id, take_profit_price FROM stock_plans WHERE reject_reason IS NULL"""

PLAN_ORDERS_SQL = _ALL_PLANS + f"""
SELECT {_PLAN_COLS} FROM stock_plans"""

ENTRY_ORDERS_SQL = _ALL_PLANS + _entries(
    "stock_plans", "CASE WHEN is_options THEN 'day' ELSE 'gtc' END"
)

PLAN_BUDGET_OVERSHOOT_SQL = _ALL_PLANS + """
SELECT intent_id, account_id, qty, risk_amount, planned_risk, planned_risk - risk_amount AS overshoot
FROM (SELECT *, qty * price_delta * (CASE WHEN is_options THEN 100 ELSE 1 END) AS planned_risk
      FROM stock_plans WHERE reject_reason IS NULL)
WHERE planned_risk > risk_amount"""

REJECT_SUMMARY_SQL = _ALL_PLANS + """
SELECT account_id, reject_reason, count(*) AS intents
FROM stock_plans WHERE reject_reason IS NOT NULL GROUP BY account_id, reject_reason"""

INGEST_TICKETS_SQL = _ALL_PLANS + """
SELECT intent_id, account_id, symbol, side, stop_loss_price, entry_price, is_options,
       prior_reason AS reject_reason
FROM tickets"""

TICKET_ORDER_ENTRY_SQL = _ALL_PLANS + _entries("ticket_plans", "'gtc'")

SCREEN_CHAINS_SQL = _ALL_PLANS + """
SELECT request_id, source_seq, symbol, expiration_date, strike_price FROM screened"""

CHAIN_EXPIRIES_SQL = _ALL_PLANS + """
SELECT request_id, list_sort(list_distinct(list(expiration_date))) AS expirations
FROM screened GROUP BY request_id"""

CHAIN_STRIKES_SQL = _ALL_PLANS + """
SELECT request_id, min(chosen_expiry) AS expiration_date,
       list_sort(list_distinct(list(strike_price))) AS strikes
FROM cands GROUP BY request_id"""

NEAREST_STRIKES_SQL = _ALL_PLANS + """
SELECT request_id, chosen_expiry AS expiration_date, nearest_strike AS strike_price FROM nearest"""

RESOLVE_CONTRACTS_SQL = _ALL_PLANS + """
SELECT request_id, status, expiration_date, strike_price, symbol, source_seq FROM resolutions"""

CHAIN_REQUEST_OUTCOMES_SQL = _ALL_PLANS + """
SELECT upper(underlying_symbol) AS underlying, status, count(*) AS requests,
       count(DISTINCT account_id) AS accounts
FROM resolutions GROUP BY ALL"""

CONTRACT_CATALOG_SQL = """
SELECT symbol, min(source_seq) AS first_seq, count(*) AS listings,
       arg_min(underlying_symbol, source_seq) AS underlying_symbol,
       arg_min(type, source_seq) AS type,
       arg_min(expiration_date, source_seq) AS expiration_date,
       arg_min(strike_price, source_seq) AS strike_price
FROM option_contracts GROUP BY symbol"""

PLAN_OPTION_ORDERS_SQL = _ALL_PLANS + f"""
SELECT {_PLAN_COLS} FROM option_plans"""

OPTION_ORDER_ENTRY_SQL = _ALL_PLANS + _entries("option_plans", "'day'")

# ---- fills -----------------------------------------------------------------

RECORD_PENDING_ORDERS_SQL = _WITH_FILLS + f"""
SELECT {_PENDING_COLS} FROM pending"""

ACK_RECONCILIATION_SQL = _WITH_FILLS + """
SELECT coalesce(p.intent_id, a.intent_id) AS intent_id,
       CASE WHEN p.intent_id IS NULL THEN 'ack_without_plan'
            WHEN a.intent_id IS NULL THEN 'missing_ack'
            WHEN a.order_id IS NOT NULL THEN 'acked'
            ELSE 'failed' END AS status,
       a.order_id
FROM accepted_plans p FULL OUTER JOIN acks a ON a.intent_id = p.intent_id"""

OPENING_FILLS_SQL = _WITH_FILLS + """
SELECT update_id, account_id, order_id, symbol, side, event_ts, fill_price FROM ofills"""

MATCH_FILLS_SQL = _WITH_FILLS + """
SELECT update_id, account_id, order_id, match_status FROM classified"""

FILL_RISK_SQL = _WITH_FILLS + """
SELECT * FROM risk"""

STOCK_EXITS_SQL = _WITH_FILLS + f"""
SELECT {_REQUEST_COLS} FROM exits WHERE NOT is_options"""

OPTION_EXITS_SQL = _WITH_FILLS + f"""
SELECT {_REQUEST_COLS} FROM exits WHERE is_options"""

EXIT_ORDERS_SQL = _WITH_FILLS + f"""
SELECT {_REQUEST_COLS} FROM exits"""

LIMIT_ORDERS_SQL = _WITH_FILLS + """
SELECT account_id, intent_id, 'limit' AS role, symbol,
       CASE WHEN side = 'buy' THEN 'sell' ELSE 'buy' END AS side, qty, 'limit' AS type,
       NULL::VARCHAR AS order_class, 'gtc' AS time_in_force, take_profit_price AS limit_price,
       NULL::DOUBLE AS stop_price
FROM pending WHERE NOT is_options"""

UNFILLED_ORDERS_SQL = _WITH_FILLS + f"""
SELECT {_PENDING_COLS} FROM unfilled"""

PROCESS_FILLS_SQL = _WITH_FILLS + """
SELECT c.update_id, c.account_id, c.order_id, c.intent_id, c.symbol, c.event_ts, c.fill_price,
       c.match_status, m.fill_risk_percent
FROM classified c LEFT JOIN matched m ON m.update_id = c.update_id"""

FILL_EXCEPTIONS_SQL = _WITH_FILLS + """
SELECT update_id, account_id, order_id, symbol, event_ts, fill_price, match_status
FROM classified WHERE match_status <> 'matched'"""

FILL_SLIPPAGE_SQL = _WITH_FILLS + """
SELECT *, CASE WHEN entry_price <> 0 THEN slippage / entry_price * 100 END AS slippage_percent
FROM slip"""

FILL_LATENCY_SQL = _WITH_FILLS + """
SELECT account_id, order_id, acked_at, event_ts AS filled_at,
       (epoch_us(event_ts) - epoch_us(acked_at)) / 1000000.0::DOUBLE AS ack_to_fill_seconds
FROM matched"""

RISK_LOG_DAILY_SQL = _WITH_FILLS + """
SELECT account_id, opened_date, count(*) AS positions_opened,
       sum(fill_risk_percent) AS total_risk_percent, max(fill_risk_percent) AS max_risk_percent
FROM risk GROUP BY account_id, opened_date"""

RISK_BUDGET_BREACHES_SQL = _WITH_FILLS + """
SELECT account_id, order_id, intent_id, risk_percent AS planned_risk_percent, fill_risk_percent,
       fill_risk_percent - risk_percent AS excess
FROM matched WHERE fill_risk_percent > risk_percent"""

ACCOUNT_ACTIVITY_SQL = _WITH_FILLS + """
SELECT p.account_id, count(*) AS intents,
       count(*) FILTER (WHERE p.reject_reason IS NULL) AS accepted,
       count(*) FILTER (WHERE p.reject_reason IS NOT NULL) AS rejected,
       count(*) FILTER (WHERE p.reject_reason IS NULL AND a.order_id IS NOT NULL) AS submitted,
       count(*) FILTER (WHERE p.reject_reason IS NULL AND a.intent_id IS NOT NULL
                        AND a.order_id IS NULL) AS failed,
       count(*) FILTER (WHERE p.reject_reason IS NULL AND a.order_id IS NOT NULL
                        AND p.intent_id IN (SELECT intent_id FROM matched)) AS filled
FROM stock_plans p LEFT JOIN acks a ON a.intent_id = p.intent_id
GROUP BY p.account_id"""

# Exact counterpart of the approximate quantiles: the value at rank ceil(q * n).
BACKTEST_PLANS_SQL = _ALL_PLANS + """,
prices AS (
  SELECT DISTINCT "order".symbol AS symbol, event_ts, update_id, "order".filled_avg_price AS price
  FROM trade_updates WHERE event IN ('fill', 'partial_fill') AND isfinite("order".filled_avg_price)
),
plans AS (
  SELECT p.*, CASE WHEN p.is_options THEN 0 ELSE CAST(round_even(p.qty * 0.5::DOUBLE, 0) AS BIGINT) END AS part,
         CASE WHEN p.is_options THEN 100 ELSE 1 END AS mult, CASE WHEN p.side = 'buy' THEN 1 ELSE -1 END AS way,
         (SELECT min(created_at) FROM order_intents i WHERE i.intent_id = p.intent_id) AS created_at
  FROM stock_plans p WHERE reject_reason IS NULL
),
entered AS (
  SELECT p.*, u.event_ts AS entered_at, u.update_id AS entry_id, u.price AS fill_price
  FROM plans p LEFT JOIN prices u ON u.symbol = p.symbol AND u.event_ts > p.created_at
  QUALIFY row_number() OVER (PARTITION BY p.intent_id ORDER BY u.event_ts, u.update_id) = 1
),
later AS (
  SELECT e.intent_id, u.event_ts, u.update_id, u.price, u.price * e.way <= e.stop_loss_price * e.way AS stops,
         e.part > 0 AND u.price * e.way >= e.take_profit_price * e.way AS pays
  FROM entered e JOIN prices u ON u.symbol = e.symbol AND (u.event_ts, u.update_id) > (e.entered_at, e.entry_id)
),
stops AS (
  SELECT * FROM later WHERE stops QUALIFY row_number() OVER (PARTITION BY intent_id ORDER BY event_ts, update_id) = 1
),
targets AS (
  SELECT l.* FROM later l LEFT JOIN stops s USING (intent_id)
  WHERE l.pays AND (s.intent_id IS NULL OR (l.event_ts, l.update_id) < (s.event_ts, s.update_id))
  QUALIFY row_number() OVER (PARTITION BY intent_id ORDER BY l.event_ts, l.update_id) = 1
),
closed AS (
  SELECT e.*, t.event_ts AS target_at, s.event_ts AS stop_at, s.price AS stop_price,
         CASE WHEN t.intent_id IS NULL THEN 0 ELSE e.part END AS by_target,
         CASE WHEN s.intent_id IS NULL THEN 0 WHEN t.intent_id IS NULL THEN e.qty ELSE e.qty - e.part END AS by_stop
  FROM entered e LEFT JOIN targets t USING (intent_id) LEFT JOIN stops s USING (intent_id)
)
SELECT intent_id, account_id, symbol, side, qty, entered_at, fill_price, target_at, stop_at,
       CASE WHEN entered_at IS NULL THEN 0 ELSE qty - by_target - by_stop END AS open_qty,
       printf('%.2f', way * mult * (CASE WHEN by_target > 0 THEN by_target * (take_profit_price - fill_price) ELSE 0 END
                                    + CASE WHEN by_stop > 0 THEN by_stop * (stop_price - fill_price) ELSE 0 END))::DOUBLE + 0 AS profit
FROM closed"""

DAILY_ACCOUNT_PROFIT_SQL = """WITH trades AS (
  SELECT account_id, "order".symbol AS symbol, event_ts, update_id, "order".filled_avg_price AS price,
         CAST(timezone('UTC', event_ts) AS DATE) AS date,
         CASE WHEN "order".side = 'sell' THEN -"order".qty ELSE "order".qty END AS units,
         CASE WHEN regexp_matches("order".symbol, '[0-9]{6}[CP][0-9]{8}$') THEN 100 ELSE 1 END AS mult
  FROM trade_updates WHERE event = 'fill' AND isfinite("order".filled_avg_price)
  QUALIFY row_number() OVER (PARTITION BY account_id, "order".id ORDER BY event_ts, update_id) = 1
),
days AS (
  SELECT account_id, CAST(unnest(generate_series(min(date), (SELECT max(date) FROM trades), INTERVAL 1 DAY)) AS DATE) AS as_of_date
  FROM trades GROUP BY account_id
),
closes AS (
  SELECT d.as_of_date, t.symbol, arg_max(t.price, (t.event_ts, t.update_id)) AS price
  FROM (SELECT DISTINCT as_of_date FROM days) d JOIN trades t ON t.date <= d.as_of_date GROUP BY ALL
),
held AS (
  SELECT d.account_id, d.as_of_date, t.symbol, t.mult, sum(CAST(t.units AS DECIMAL(28, 9))) AS units, sum(t.units * t.price * t.mult) AS paid
  FROM days d JOIN trades t ON t.account_id = d.account_id AND t.date <= d.as_of_date GROUP BY ALL
)
SELECT account_id, as_of_date, count(*) FILTER (units <> 0) AS open_symbols,
       printf('%.2f', sum(CAST(units AS DOUBLE) * price * mult))::DOUBLE + 0 AS holdings_value,
       printf('%.2f', sum(CAST(units AS DOUBLE) * price * mult) - sum(paid))::DOUBLE + 0 AS profit
FROM held JOIN closes USING (as_of_date, symbol) GROUP BY ALL"""

SLIPPAGE_QUANTILES_EXACT_SQL = _WITH_FILLS + """,
pct AS (
  SELECT symbol, slippage / entry_price * 100 AS slippage_percent FROM slip
  WHERE entry_price <> 0 AND slippage IS NOT NULL
),
ranked AS (
  SELECT symbol, slippage_percent,
         row_number() OVER (PARTITION BY symbol ORDER BY slippage_percent) AS rk,
         count(*) OVER (PARTITION BY symbol) AS n
  FROM pct
)
SELECT symbol, max(n) AS fills,
       max(slippage_percent) FILTER (WHERE rk = greatest(1, ceil(0.5 * n))) AS p50,
       max(slippage_percent) FILTER (WHERE rk = greatest(1, ceil(0.95 * n))) AS p95
FROM ranked GROUP BY symbol"""

# ---- update log and book -----------------------------------------------

_UPDATES = """
updates AS (
  SELECT * FROM trade_updates QUALIFY row_number() OVER (PARTITION BY update_id ORDER BY event_ts) = 1
),
status AS (
  SELECT account_id, "order".id AS order_id,
         arg_max(event, (event_ts, update_id)) AS last_event,
         arg_max("order".status, (event_ts, update_id)) AS last_status,
         max(event_ts) AS last_event_ts,
         count(*) AS events,
         bool_or(event = 'fill') AS filled
  FROM updates GROUP BY ALL
)"""

CLEAN_TRADE_UPDATES_SQL = f"""WITH {_UPDATES.strip()}
SELECT update_id, account_id, event_ts, event, "order" FROM updates"""

TRADE_UPDATE_FEED_SQL = f"""WITH {_UPDATES.strip()}
SELECT update_id, account_id, event_ts, upper(event) AS event, "order".symbol AS symbol,
       "order".side AS side, "order".type AS type, "order".qty AS qty, "order".status AS status,
       "order".limit_price AS limit_price, "order".stop_price AS stop_price,
       CASE WHEN event = 'fill' THEN "order".filled_avg_price END AS fill_price
FROM updates"""

ORDER_STATUS_LATEST_SQL = f"""WITH {_UPDATES.strip()}
SELECT * FROM status"""

STALE_PENDING_ORDERS_SQL = _WITH_FILLS + "," + _UPDATES + """
SELECT u.account_id, u.order_id, u.intent_id, u.symbol, s.last_event, s.last_status, s.last_event_ts
FROM unfilled u LEFT JOIN status s ON s.account_id = u.account_id AND s.order_id = u.order_id"""

DAILY_FILL_ACTIVITY_SQL = f"""WITH {_UPDATES.strip()}
SELECT CAST(timezone('UTC', event_ts) AS DATE) AS fill_date, "order".symbol AS symbol,
       count(*) AS fills,
       count(*) FILTER (WHERE "order".position_intent IN ('buy_to_open', 'sell_to_open'))
         AS opening_fills,
       count(*) FILTER (WHERE "order".position_intent IN ('buy_to_close', 'sell_to_close'))
         AS closing_fills,
       count(DISTINCT account_id) AS accounts
FROM updates WHERE event = 'fill' GROUP BY ALL"""

# Exact counterpart of the approximate distinct-account count.
SYMBOL_ACCOUNT_REACH_EXACT_SQL = """
SELECT "order".symbol AS symbol, count(DISTINCT account_id) AS accounts
FROM trade_updates GROUP BY ALL"""

_ORDER_ROWS = """
order_rows AS (
  SELECT account_id, order_id, 0 AS leg_no, symbol, side, qty, limit_price, stop_price, type,
         time_in_force
  FROM broker_orders
  UNION ALL
  SELECT account_id, order_id, leg_no, leg.symbol, leg.side, leg.qty, leg.limit_price,
         leg.stop_price, leg.type, leg.time_in_force
  FROM (SELECT account_id, order_id, generate_subscripts(legs, 1) AS leg_no, unnest(legs) AS leg
        FROM broker_orders WHERE legs IS NOT NULL AND len(legs) > 0)
)"""

ORDERS_REPORT_SQL = f"""WITH {_ORDER_ROWS.strip()}
SELECT account_id, order_id, CAST(leg_no AS INTEGER) AS leg_no, symbol, side, qty,
       coalesce(limit_price, stop_price) AS price, type, upper(time_in_force) AS tif
FROM order_rows"""

_POSITIONS = """
pos AS (
  SELECT account_id, symbol,
         TRY_CAST(trim(qty) AS DOUBLE) AS qty,
         TRY_CAST(trim(avg_entry_price) AS DOUBLE) AS avg_entry_price,
         TRY_CAST(trim(market_value) AS DOUBLE) AS market_value,
         TRY_CAST(trim(cost_basis) AS DOUBLE) AS cost_basis,
         TRY_CAST(trim(unrealized_pl) AS DOUBLE) AS unrealized_pl
  FROM positions
)"""

POSITIONS_REPORT_SQL = f"""WITH {_POSITIONS.strip()}
SELECT * FROM pos"""

SUBMISSION_ERROR_REPORT_SQL = """
SELECT intent_id, acked_at,
       CASE WHEN json_valid(error_text) AND json_type(error_text) = 'OBJECT'
                 AND json_type(error_text, '$.message') = 'VARCHAR'
            THEN json_extract_string(error_text, '$.message')
            ELSE error_text END AS error_message
FROM order_acks WHERE order_id IS NULL
QUALIFY row_number() OVER (PARTITION BY intent_id ORDER BY acked_at) = 1"""

UNPROTECTED_POSITIONS_SQL = f"""WITH {_POSITIONS.strip()}, {_ORDER_ROWS.strip()},
stops AS (
  SELECT account_id, symbol, side, sum(qty) AS stop_qty FROM order_rows
  WHERE type IN ('stop', 'stop_limit') GROUP BY ALL
)
SELECT p.account_id, p.symbol, p.qty AS position_qty, coalesce(s.stop_qty, 0.0) AS stop_qty
FROM pos p LEFT JOIN stops s
  ON s.account_id = p.account_id AND s.symbol = p.symbol
 AND s.side = (CASE WHEN p.qty > 0 THEN 'sell' ELSE 'buy' END)
WHERE p.qty <> 0 AND coalesce(s.stop_qty, 0.0) < abs(p.qty)"""

SYMBOL_EXPOSURE_SQL = f"""WITH {_POSITIONS.strip()}
SELECT symbol, count(DISTINCT account_id) AS holders,
       coalesce(sum(qty), 0.0) AS net_qty,
       coalesce(sum(market_value) FILTER (WHERE qty > 0), 0.0) AS long_value,
       coalesce(sum(market_value) FILTER (WHERE qty < 0), 0.0) AS short_value,
       coalesce(sum(unrealized_pl), 0.0) AS unrealized_pl,
       count(*) FILTER (WHERE market_value IS NULL) AS unpriced
FROM pos GROUP BY symbol"""

ACCOUNT_EXPOSURE_SQL = f"""WITH {_POSITIONS.strip()}, {_BUDGETS.strip()},
per_account AS (
  SELECT account_id, count(*) AS positions,
         coalesce(sum(market_value) FILTER (WHERE qty > 0), 0.0) AS long_value,
         coalesce(sum(market_value) FILTER (WHERE qty < 0), 0.0) AS short_value,
         coalesce(sum(unrealized_pl), 0.0) AS unrealized_pl
  FROM pos GROUP BY account_id
)
SELECT a.*, b.account_value,
       CASE WHEN b.account_value <> 0
            THEN (a.long_value - a.short_value) / b.account_value END AS gross_leverage
FROM per_account a LEFT JOIN budget b USING (account_id)"""

# ---- outbox ----------------------------------------------------------------

ORDER_OUTBOX_SQL = (
    _WITH_FILLS
    + "\n"
    + _entries("stock_plans", "CASE WHEN is_options THEN 'day' ELSE 'gtc' END")
    + "\nUNION ALL"
    + _entries("ticket_plans", "'gtc'")
    + "\nUNION ALL"
    + _entries("option_plans", "'day'")
    + f"\nUNION ALL\n  SELECT {_REQUEST_COLS} FROM exits"
)
