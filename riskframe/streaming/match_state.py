"""Per-order matching state for the fill stream.

Each ``(account_id, order_id)`` key has one small state record:

* EARLY   - fills arrived before the order's pending row; they are held.
* WAITING - the pending row is known and no priced opening fill yet.
* DONE    - a priced opening fill consumed the order.

The state functions can also expire WAITING records (off by default).

A call from Spark into Python costs far more than matching an order, so the stream groups
orders into blocks by a hash of their key, and one call moves all orders of a block that have news
(``make_block_function``). ``make_state_function`` does the same for a stream grouped by order.

A pending row moves EARLY or empty state to WAITING (classifying held fills),
a priced fill moves WAITING to DONE. Within a micro-batch pending rows apply
first, then fills by ``(event_ts, update_id)``. Redelivered updates are
dropped by their update id. EARLY and DONE records expire ``lateness`` after
they were last touched, measured on ingestion time; an expiring EARLY record
reports its held fills as ``unknown_order``. WAITING records never expire:
a stock entry is good until cancelled.

All arithmetic (risk, exits) happens outside, on the emitted rows, so the
stream shares it with batch processing.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd

EARLY, WAITING, DONE = "early", "waiting", "done"

# A pending row only names its plan; plan attributes are joined back on the
# emitted rows, outside Python.
PENDING_FIELDS = ["intent_id"]
FILL_FIELDS = ["update_id", "symbol", "event_ts_us", "fill_price", "ingested_ms"]

OUTPUT_SCHEMA = (
    "update_id long, account_id long, order_id string, match_status string, symbol string, "
    "event_ts_us long, fill_price double, ingested_ms long, intent_id long"
)
# One block: the records of its orders, and the fills that it holds, each with its order's key.
BLOCK_SCHEMA = "orders string, held string"
OUTPUT_COLUMNS = [c.strip().split(" ")[0] for c in OUTPUT_SCHEMA.split(",")]


def _emit(key, fills: list[dict], statuses: list[str], pending: dict | None) -> list[dict]:
    account, order = key
    intent = pending["intent_id"] if pending else None
    return [
        {"account_id": account, "order_id": order, "intent_id": intent, "match_status": status, **fill}
        for fill, status in zip(fills, statuses)
    ]


def _frame(rows: list[dict]) -> pd.DataFrame:
    """Output rows as they are: inferred types would round large ids where others are missing."""
    return pd.DataFrame({c: pd.Series([r[c] for r in rows], dtype=object) for c in OUTPUT_COLUMNS})


def _classify(fills: list[dict], already_done: bool) -> tuple[list[str], bool]:
    statuses, done = [], already_done
    for fill in fills:
        if fill["fill_price"] is None:
            statuses.append("no_fill_price")
        elif done:
            statuses.append("duplicate_fill")
        else:
            statuses.append("matched")
            done = True
    return statuses, done


def _news(batches: Iterator[pd.DataFrame], key: tuple | None = None) -> dict[tuple, dict]:
    """New events by order: its first pending row, its fills, and when the last of them came in.

    All events are those of ``key``, or each names its own order.
    """
    news: dict[tuple, dict] = {}
    for pdf in batches:
        accounts, orders = ([None] * len(pdf),) * 2 if key else (pdf["account_id"].tolist(), pdf["order_id"].tolist())
        for account, order_id, kind, intent_id, update_id, symbol, event_ts_us, fill_price, ingested_ms in zip(
            accounts, orders, *(pdf[c].tolist() for c in ["kind", *PENDING_FIELDS, *FILL_FIELDS])
        ):
            of = key or (None if account is None else int(account), order_id)
            order = news.get(of)
            if order is None:
                order = news[of] = {"pending": None, "fills": [], "ingested_ms": ingested_ms}
            elif ingested_ms > order["ingested_ms"]:
                order["ingested_ms"] = ingested_ms
            # Pandas has NaN, which differs from itself, where a value is missing among numbers.
            if kind == "fill":
                order["fills"].append({
                    "update_id": update_id if update_id == update_id else None,
                    "symbol": symbol if symbol == symbol else None,
                    "event_ts_us": event_ts_us if event_ts_us == event_ts_us else None,
                    "fill_price": fill_price if fill_price == fill_price else None,
                    "ingested_ms": ingested_ms if ingested_ms == ingested_ms else None,
                })
            elif order["pending"] is None:
                order["pending"] = {"intent_id": intent_id if intent_id == intent_id else None}
    return news


def _by_time(fill: dict) -> tuple:
    return fill["event_ts_us"], fill["update_id"]


def _begin(key, news: dict) -> tuple[dict, list[dict]]:
    """The record of a new order with one fill at most, which most orders are, and the rows to emit."""
    pending, fills = news["pending"], news["fills"]
    record = {"phase": WAITING, "pending": pending, "held": [], "seen": [fill["update_id"] for fill in fills]}
    if pending is None:
        return record | {"phase": EARLY, "held": fills}, []
    if not fills:
        return record, []
    statuses, done = _classify(fills, False)
    if done:
        record["phase"] = DONE
    return record, _emit(key, fills, statuses, pending)


def _advance(key, order: dict | None, news: dict) -> tuple[dict, list[dict]]:
    """Apply an order's new events to its record; return the new record and the rows to emit."""
    if order is None and len(news["fills"]) < 2:
        return _begin(key, news)
    order = order or {"phase": None, "pending": None, "held": [], "seen": []}
    pending, held, seen = order["pending"], order["held"], order["seen"]
    new_fills = []
    if news["fills"]:
        known = set(seen)
        for fill in news["fills"]:
            if fill["update_id"] not in known:
                known.add(fill["update_id"])
                new_fills.append(fill)
        new_fills.sort(key=_by_time)
        seen = sorted(known)
    out: list[dict] = []

    if pending is None and news["pending"]:
        pending = news["pending"]
        todo = sorted(held + new_fills, key=_by_time)
        statuses, done = _classify(todo, False)
        out = _emit(key, todo, statuses, pending)
        held, phase = [], (DONE if done else WAITING)
    elif pending is None:
        held = held + new_fills
        phase = EARLY
    else:
        statuses, done = _classify(new_fills, order["phase"] == DONE)
        out = _emit(key, new_fills, statuses, pending)
        phase = DONE if done else WAITING
    return {"phase": phase, "pending": pending, "held": held, "seen": seen}, out


def _expiry(phase: str, news: dict, lateness_ms: int, pending_expiry_ms: int | None) -> int | None:
    """When to forget an order that these events have just touched; None for never."""
    kept_for = lateness_ms if phase in (EARLY, DONE) else pending_expiry_ms
    return None if kept_for is None else int(news["ingested_ms"]) + kept_for


def make_state_function(lateness_ms: int, pending_expiry_ms: int | None = None):
    """The ``applyInPandasWithState`` function of a stream grouped by order.

    ``pending_expiry_ms``, when set, also forgets WAITING orders that long
    after they were last touched (off by default: entries are good until
    cancelled). A forgotten order stays in the batch pending book; a later
    fill for it reads as ``unknown_order``.
    """

    def step(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            phase, _, held_js, _ = state.get
            state.remove()
            if phase == EARLY:
                held = json.loads(held_js)
                yield _frame(_emit(key, held, ["unknown_order"] * len(held), None))
            return

        news = _news(batches, key)[key]
        order = None
        if state.exists:
            phase, *saved = state.get
            order = {"phase": phase} | dict(zip(("pending", "held", "seen"), map(json.loads, saved)))
        order, out = _advance(key, order, news)
        state.update((order["phase"], *(json.dumps(order[f]) for f in ("pending", "held", "seen"))))
        expires = _expiry(order["phase"], news, lateness_ms, pending_expiry_ms)
        if expires is not None:
            state.setTimeoutTimestamp(expires)
        if out:
            yield _frame(out)

    return step


def _load_block(state) -> dict[tuple, dict]:
    """The records of a block's orders by ``(account_id, order_id)``."""
    if not state.exists:
        return {}
    orders_js, held_js = state.get
    orders = {
        (account, order): {"phase": phase, "pending": pending, "held": [], "seen": seen, "expires": expires}
        for account, order, phase, pending, seen, expires in json.loads(orders_js)
    }
    for fill in json.loads(held_js):
        key = fill.pop("account_id"), fill.pop("order_id")
        orders[key]["held"].append(fill)
    return orders


def _save_block(state, orders: dict[tuple, dict]) -> None:
    """Keep a block's orders, and have Spark call again when the first of them expires."""
    if not orders:
        state.remove()
        return
    records = [[*key, o["phase"], o["pending"], o["seen"], o["expires"]] for key, o in orders.items()]
    held = [{"account_id": key[0], "order_id": key[1], **fill} for key, o in orders.items() for fill in o["held"]]
    state.update((json.dumps(records), json.dumps(held)))
    expiries = [o["expires"] for o in orders.values() if o["expires"] is not None]
    if expiries:
        state.setTimeoutTimestamp(min(expiries))


def make_block_function(lateness_ms: int, pending_expiry_ms: int | None = None):
    """The ``applyInPandasWithState`` function of a stream grouped by blocks of orders.

    Every order is matched and forgotten by itself, as by ``make_state_function``. Events name their
    order in ``account_id`` (as text, which keeps ids exact beside missing ones) and ``order_id``.
    """

    def step(_, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        orders, out = _load_block(state), []
        for key, news in ({} if state.hasTimedOut else _news(batches)).items():
            order, rows = _advance(key, orders.get(key), news)
            order["expires"] = _expiry(order["phase"], news, lateness_ms, pending_expiry_ms)
            orders[key] = order
            out += rows
        now = state.getCurrentWatermarkMs()
        for key in [k for k, o in orders.items() if o["expires"] is not None and o["expires"] <= now]:
            held = orders.pop(key)["held"]
            out += _emit(key, held, ["unknown_order"] * len(held), None)
        _save_block(state, orders)
        if out:
            yield _frame(out)

    return step
