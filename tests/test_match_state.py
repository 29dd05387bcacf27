"""The per-order state machine of the fill stream, driven without Spark."""

from __future__ import annotations

import pandas as pd

from riskframe.streaming import match_state
from riskframe.streaming.match_state import (
    DONE,
    EARLY,
    FILL_FIELDS,
    PENDING_FIELDS,
    WAITING,
    make_block_function,
    make_state_function,
)

KEY = (7, "O1")
PLAN = {"intent_id": 1, "plan_symbol": "AAPL", "plan_side": "buy", "qty": 10, "stop_loss_price": 98.0,
        "take_profit_price": 106.0, "is_options": False, "account_value": 1e4, "entry_price": 100.0,
        "acked_at_us": 0, "risk_percent": 1.0}


class FakeState:
    """Stands in for Spark's GroupState in these tests."""

    def __init__(self):
        self.value, self.timeout, self.hasTimedOut, self.watermark = None, None, False, 0

    @property
    def exists(self):
        return self.value is not None

    @property
    def get(self):
        return self.value

    def update(self, value):
        self.value = value

    def remove(self):
        self.value = None

    def setTimeoutTimestamp(self, ts):
        self.timeout = ts

    def getCurrentWatermarkMs(self):
        return self.watermark


def _pending(at=1000):
    row = {f: None for f in FILL_FIELDS} | PLAN | {"kind": "pending", "ingested_ms": at}
    return row


def _fill(uid, ts, price, at=1000):
    row = {f: None for f in PENDING_FIELDS} | {"kind": "fill", "update_id": uid, "symbol": "AAPL",
                                                "event_ts_us": ts, "fill_price": price, "ingested_ms": at}
    return row


def _run(step, state, rows):
    out = list(step(KEY, iter([pd.DataFrame(rows)]), state))
    return {r["update_id"]: r["match_status"] for df in out for r in df.to_dict("records")}


def test_fill_before_pending_is_held_then_matched():
    step, state = make_state_function(5000), FakeState()
    assert _run(step, state, [_fill(1, 10, 100.0), _fill(2, 5, None)]) == {}
    assert state.value[0] == EARLY and state.timeout == 6000
    got = _run(step, state, [_pending(2000), _fill(3, 20, 101.0)])
    assert got == {2: "no_fill_price", 1: "matched", 3: "duplicate_fill"}
    assert state.value[0] == DONE


def test_waiting_then_done_and_redelivery_dropped():
    step, state = make_state_function(5000), FakeState()
    assert _run(step, state, [_pending()]) == {}
    assert state.value[0] == WAITING and state.timeout is None
    assert _run(step, state, [_fill(1, 10, None)]) == {1: "no_fill_price"}
    assert _run(step, state, [_fill(2, 11, 100.0), _fill(2, 11, 100.0)]) == {2: "matched"}
    assert _run(step, state, [_fill(2, 11, 100.0), _pending()]) == {}
    assert _run(step, state, [_fill(4, 12, 100.5)]) == {4: "duplicate_fill"}


def test_timeouts():
    step, state = make_state_function(5000), FakeState()
    _run(step, state, [_fill(1, 10, 100.0)])
    state.hasTimedOut = True
    assert _run(step, state, []) == {1: "unknown_order"}
    assert not state.exists
    step, state = make_state_function(5000, pending_expiry_ms=9000), FakeState()
    _run(step, state, [_pending(1000)])
    assert state.timeout == 10000
    state.hasTimedOut = True
    assert _run(step, state, []) == {} and not state.exists


def test_output_keeps_large_ids_beside_missing_ones():
    large = 2**53 + 1
    rows = [dict.fromkeys(match_state.OUTPUT_COLUMNS), dict.fromkeys(match_state.OUTPUT_COLUMNS, large)]
    assert match_state._frame(rows)["intent_id"].tolist() == [None, large]


def _of_order(order_id, row):
    return {"account_id": "7", "order_id": order_id} | row


def test_orders_of_a_block_are_matched_in_one_call_and_forgotten_one_by_one():
    step, state = make_block_function(5000), FakeState()
    first = [_of_order("O1", _pending()), _of_order("O1", _fill(1, 10, 100.0)), _of_order("O2", _pending()),
             _of_order("O3", _fill(2, 10, 100.0)), _of_order("O4", _fill(3, 10, 100.0, at=3000))]
    assert _run(step, state, first) == {1: "matched"}
    assert state.timeout == 6000
    again = [_of_order("O1", _fill(1, 10, 100.0, at=4000)), _of_order("O1", _fill(4, 11, 100.5, at=4000))]
    assert _run(step, state, again) == {4: "duplicate_fill"}
    state.hasTimedOut, state.watermark = True, 6000
    assert _run(step, state, []) == {2: "unknown_order"}
    assert state.timeout == 8000
    # O4 expires while another order of its block has news; the waiting O2 never does.
    state.hasTimedOut, state.watermark = False, 20000
    assert _run(step, state, [_of_order("O2", _fill(5, 12, 99.0, at=21000))]) == {3: "unknown_order", 5: "matched"}
    state.hasTimedOut, state.watermark = True, 26000
    assert _run(step, state, []) == {} and not state.exists
