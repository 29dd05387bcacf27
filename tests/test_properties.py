"""Properties: every intent is planned once, and partitioning changes nothing."""

from __future__ import annotations

import os

from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.operators import planning
from riskframe.plans import fills as fill_queries
from tests.rows import account, frame, intent

sides = st.sampled_from(["buy", "sell", "BUY", " buy", ""])
prices = st.one_of(st.none(), st.just(float("nan")), st.integers(1, 50_000).map(lambda c: c / 100))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 60), st.integers(1, 6), sides, prices, prices, st.booleans()),
                min_size=1, max_size=120))
def test_every_intent_planned_once(spark, rows):
    intents = [intent(i, a, "X", s, stop, entry, opt) for i, a, s, stop, entry, opt in rows]
    accounts = [account(a, str(1000 * a), risk=0.5 * a) for a in range(1, 5)]
    plans = planning.plan_orders(frame(spark, "order_intents", intents), frame(spark, "accounts", accounts))
    got = plans.collect()
    assert sorted(r.intent_id for r in got) == sorted({i for i, *_ in rows})
    for r in got:
        assert (r.reject_reason is None) == (r.qty is not None)
        assert r.qty is None or r.qty >= 1


def test_partitioning_changes_nothing(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(tuple(r) for r in fill_queries.process_fills(spark, data_dir).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert results[0] == results[1]
