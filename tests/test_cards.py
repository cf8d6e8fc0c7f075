"""Per-card operators: the split-card path of previous amounts, ranks, history and spikes."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from paysight.operators import cards
from tests.conftest import data_dir
from tests.rows import tx_frame


def test_activity_rank_shares_ranks_and_leaves_gaps(spark):
    rows = [dict(cc_num=c, trans_num=f"{c}-{i}") for c, n in [(1, 3), (2, 3), (3, 2), (4, 2), (5, 1)] for i in range(n)]
    got = cards.card_activity_rank(tx_frame(spark, rows), k=3).collect()
    assert [(r.cc_num, r.rank_by_activity) for r in got] == [(1, 1), (2, 1), (3, 3)]


def test_spikes_are_strict_and_ignore_missing_predecessors(spark):
    t0 = dt.datetime(2026, 1, 1, 8)
    amounts = ["10.00", "50.00", "250.01", "0.00", "0.01"]
    rows = [dict(cc_num=7, trans_num=f"t{i}", trans_date_trans_time=t0 + dt.timedelta(hours=i), amt=Decimal(a))
            for i, a in enumerate(amounts)]
    got = cards.spending_spikes(tx_frame(spark, rows)).collect()
    assert sorted(r.amt for r in got) == [Decimal("0.01"), Decimal("250.01")]


def test_tied_times_order_by_payment_id(spark):
    t0 = dt.datetime(2026, 3, 1, 12)
    rows = [dict(cc_num=9, trans_num="b", trans_date_trans_time=t0, amt=Decimal("2.00")),
            dict(cc_num=9, trans_num="a", trans_date_trans_time=t0, amt=Decimal("1.00")),
            dict(cc_num=9, trans_num="c", trans_date_trans_time=None, amt=Decimal("3.00"))]
    got = cards.card_history(tx_frame(spark, rows), 9).collect()
    assert [(r.amt, r.prev_amt) for r in got] == [
        (Decimal("1.00"), None), (Decimal("2.00"), Decimal("1.00")), (Decimal("3.00"), Decimal("2.00"))]
