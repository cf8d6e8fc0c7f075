"""Properties: report totals add up, the two distance formulas agree, the schema check raises."""

from __future__ import annotations

from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paysight.functions import geo
from paysight.operators import distribution, reports
from paysight.plans.reports import list_transaction_columns
from paysight.schema import conform
from paysight.settings import as_of_date
from paysight.sources.tables import read_transactions
from tests.conftest import data_dir
from tests.rows import tx_frame

SLICES = {
    "category": reports.fraud_rate_by_category,
    "gender": reports.fraud_rate_by_gender,
    "state": reports.fraud_rate_by_state,
    "merchant": reports.fraud_rate_by_merchant,
    "hour": reports.fraud_rate_by_hour,
    "category_and_hour": reports.fraud_rate_by_category_and_hour,
    "amount_band": reports.fraud_rate_by_amount_band,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_group_totals_add_up_to_the_row_count(spark, folder):
    tx = read_transactions(spark, data_dir(folder))
    n, fraud = tx.count(), tx.where("is_fraud").count()
    for name, report in SLICES.items():
        got = report(tx).agg(F.sum("total"), F.sum("fraud_count")).first()
        assert (got[0], got[1]) == (n, fraud), name
    banded = reports.fraud_rate_by_age_group(tx, as_of_date(spark, "2027-01-01"))
    assert banded.agg(F.sum("total")).first()[0] == n


coordinate = st.tuples(st.decimals(-89, 89, places=6), st.decimals(-179, 179, places=6))


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(coordinate, coordinate), min_size=1, max_size=40))
def test_cosine_and_haversine_agree_beyond_a_mile(spark, pairs):
    rows = [(a[0], a[1], b[0], b[1]) for a, b in pairs]
    df = spark.createDataFrame(rows, "lat decimal(9,6), long decimal(9,6), merch_lat decimal(9,6), merch_long decimal(9,6)")
    for r in df.select(geo.cosine_miles().alias("c"), geo.haversine_miles().alias("h")).collect():
        assert r.c == r.c and r.h == r.h
        if r.h > 1:
            assert abs(r.c - r.h) < 0.01


def test_length_check_raises_on_a_too_long_state(spark):
    tx = tx_frame(spark, [dict(trans_num="t", state="Oregon", amt=Decimal("1.00"))])
    with pytest.raises(Exception):
        conform(tx, check_lengths=True).collect()
    assert conform(tx).first().state == "Oregon"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_answers_stay_within_their_error_bounds(spark, folder):
    tx = read_transactions(spark, data_dir(folder))
    exact = {r.category: r.n for r in tx.groupBy("category").agg(F.countDistinct("cc_num").alias("n")).collect()}
    for r in distribution.approx_distinct_cards_by_category(tx).collect():
        assert 1 <= r.approx_cards <= r.n_rows
        assert abs(r.approx_cards - exact[r.category]) <= 0.05 * exact[r.category]
    amounts = {}
    for r in tx.where("amt IS NOT NULL AND is_fraud IS NOT NULL").select("is_fraud", "amt").collect():
        amounts.setdefault(r.is_fraud, []).append(r.amt)
    for r in distribution.approx_amount_quartiles(tx).collect():
        values = sorted(amounts[r.is_fraud])
        n = len(values)
        assert r.n == n and r.q1 <= r.median <= r.q3
        for p, v in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - p * n) for k in ranks) <= max(1, 0.01 * n)


def test_listed_columns_are_the_stored_ones(spark, tmp_path):
    tx = read_transactions(spark, data_dir("sf0.001")).limit(5)
    stored = tx.withColumn("amt", F.col("amt").cast("double")).withColumn("note", F.lit("x"))
    stored.write.parquet(f"{tmp_path}/card_transactions.parquet")
    listed = [(r.column_name, r.data_type) for r in list_transaction_columns(spark, str(tmp_path)).orderBy("ordinal").collect()]
    assert listed == stored.dtypes and ("amt", "double") in listed
