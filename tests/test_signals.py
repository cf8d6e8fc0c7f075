"""Feature drift against a count in plain Python, and history features on hand-made payments."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from paysight.operators import signals
from paysight.operators.features import FEATURES
from tests.conftest import data_dir
from tests.rows import tx_frame

SCHEMA = ", ".join(f"{name} double" for name in FEATURES)


def _made_up(rng, n, shift):
    """Made-up feature rows with many ties, negative amounts and missing values."""
    row = lambda: [rng.choice([None, round(rng.gauss(shift, 3), rng.choice([0, 2]))]) if rng.random() < 0.3 else float(rng.randint(0, 5) + shift)
                   for _ in FEATURES]
    return [tuple(row()) for _ in range(n)]


def _drift(name, old, new):
    old, new = [v for v in old if v is not None], [v for v in new if v is not None]
    if not old or not new:
        return None
    values = set(old) | set(new)
    if name in signals.CODES:
        return sum(abs(old.count(v) / len(old) - new.count(v) / len(new)) for v in values) / 2
    return max(abs(sum(o <= v for o in old) / len(old) - sum(n <= v for n in new) / len(new)) for v in values)


def test_drift_equals_a_plain_count_and_ignores_repeats(spark):
    rng = random.Random(5)
    old = _made_up(rng, 150, 0)
    months = {dt.date(2026, 1, 1): _made_up(rng, 90, 0), dt.date(2026, 2, 1): _made_up(rng, 40, 2), dt.date(2026, 3, 1): [(None,) * 7] * 3,
              dt.date(2026, 4, 1): [(99.0,) * 7]}
    known = spark.createDataFrame(old, SCHEMA)
    received = spark.createDataFrame([(month, *row) for month, rows in months.items() for row in rows], f"month date, {SCHEMA}")
    got = {(r.month, r.feature): r for r in signals.feature_drift(known, received).collect()}
    assert len(got) == len(months) * 7
    for (month, name), row in got.items():
        at = FEATURES.index(name)
        new = [r[at] for r in months[month]]
        assert (row.n_payments, row.n_missing) == (len(new), new.count(None))
        expected = _drift(name, [r[at] for r in old], new)
        assert row.drift is None if expected is None else abs(row.drift - expected) < 1e-12, (month, name)
    doubled = {(r.month, r.feature): r for r in signals.feature_drift(known, received.union(received)).collect()}
    for key, row in doubled.items():
        assert row.n_payments == 2 * got[key].n_payments
        assert (row.drift or 0) == (got[key].drift or 0) or abs(row.drift - got[key].drift) < 1e-12
    nothing_known = signals.feature_drift(known.limit(0), received)
    assert nothing_known.where("drift IS NOT NULL").count() == 0 and nothing_known.count() == len(got)


def test_signals_without_both_labels_have_no_strength(spark):
    # Made-up payments, all legitimate.
    tx = tx_frame(spark, [dict(cc_num=1, trans_num=str(n), amt=Decimal(n), is_fraud=False) for n in range(5)])
    features = tx.select(*(F.col("amt").cast("double").alias(name) for name in FEATURES), F.lit(0.0).alias("label"))
    rows = signals.fraud_signal_strength(tx, features).collect()
    assert [(r.n_payments, r.strength) for r in rows] == [(5, None)] * 8
    empty = signals.fraud_signal_strength(tx.limit(0), features.limit(0)).collect()
    assert [(r.n_payments, r.strength) for r in empty] == [(0, None)] * 8
