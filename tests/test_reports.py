"""Book reports: orders with legs, positions, errors, exposure and the update log."""

from __future__ import annotations

import datetime as dt

from riskframe.operators import updates
from tests.rows import T0, frame, update


def _order(oid, legs, limit=None, stop=None, tif="gtc", otype="limit", side="sell", qty=10.0, symbol="AAPL"):
    return (7, oid, symbol, side, qty, limit, stop, otype, tif, "oco", "new", T0, legs)


def _leg(limit=None, stop=None, otype="stop", side="sell", qty=5.0):
    return ("AAPL", side, qty, limit, stop, otype, "day")


def test_order_status_ignores_late_rows(spark):
    ups = [update(1, 7, "O1", event="new", ts=T0), update(3, 7, "O1", event="fill", price=1.0, ts=T0 + dt.timedelta(hours=2)),
           update(2, 7, "O1", event="canceled", ts=T0 + dt.timedelta(hours=1)),
           update(3, 7, "O1", event="fill", price=1.0, ts=T0 + dt.timedelta(hours=2))]
    (row,) = updates.order_status_latest(frame(spark, "trade_updates", ups)).collect()
    assert (row.last_event, row.events, row.filled) == ("fill", 3, True)
    feed = {r.update_id: r for r in updates.trade_update_feed(frame(spark, "trade_updates", ups)).collect()}
    assert feed[3].event == "FILL" and feed[3].fill_price == 1.0 and feed[1].fill_price is None


def test_read_trade_updates_batch_json_and_stream(spark, scratch):
    import os

    from riskframe.sources.tables import read_trade_updates

    ups = frame(spark, "trade_updates", [update(1, 7, "O1", price=1.5), update(2, 7, "O2")])
    ups.write.json(os.path.join(scratch, "log"))
    batch = read_trade_updates(spark, os.path.join(scratch, "log"), fmt="json")
    assert sorted(r.order.id for r in batch.collect()) == ["O1", "O2"]
    stream = read_trade_updates(spark, os.path.join(scratch, "log"), streaming=True, fmt="json")
    assert stream.isStreaming and stream.schema == batch.schema
