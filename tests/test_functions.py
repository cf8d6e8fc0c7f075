"""Column functions on hand-made edge cases: exact rounding, ages, distances, box plots."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import functions as F

from paysight.functions import geo
from paysight.functions import time as t
from paysight.functions.rates import rate_pct
from paysight.operators import distribution, reports
from tests.rows import tx_frame


def test_rate_rounds_half_away_from_zero_exactly(spark):
    df = spark.createDataFrame([(201, 20000), (1, 3), (2, 3), (0, 5), (5, 0)], "k long, n long")
    got = [r.p for r in df.select(rate_pct("k", "n").alias("p")).collect()]
    assert got == [1.01, 33.33, 66.67, 0.0, None]


def test_mean_amount_is_rounded_once(spark):
    rows = [dict(trans_num=str(i), amt=Decimal("0.01"), is_fraud=False) for i in range(10000)]
    rows += [dict(trans_num=f"z{i}", amt=Decimal("0.00"), is_fraud=False) for i in range(10001)]
    got = reports.amount_stats_by_label(tx_frame(spark, rows)).collect()
    assert got[0].avg_amount == Decimal("0.00")


def test_sql_rate_counts_null_labels_but_series_skips_them(spark):
    rows = [dict(trans_num=str(i), category="c", is_fraud=v) for i, v in enumerate([True, False, None])]
    tx = tx_frame(spark, rows)
    assert reports.fraud_rate_by_category(tx).first().fraud_rate_pct == 33.33
    assert reports.category_rate_series(tx).first().fraud_rate_pct == 50.0


def test_age_bands_and_day_based_age(spark):
    as_of = F.lit("2025-02-28").cast("date")
    dobs = [dt.date(2000, 2, 28), dt.date(2000, 2, 29), dt.date(1985, 2, 28), dt.date(1965, 2, 28), None]
    df = spark.createDataFrame([(d,) for d in dobs], "dob date")
    got = df.select(t.age_group("dob", as_of).alias("g"), t.age_feature("dob", as_of).alias("f")).collect()
    assert [r.g for r in got] == ["25-39", "Under 25", "40-59", "60+", "60+"]
    assert [r.f for r in got] == [25, 25, 40, 60, None]


def test_age_is_independent_of_the_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.createDataFrame([(dt.date(2000, 10, 8),)], "dob date")
        got = df.select(t.age_years("dob", F.lit("2025-10-08").cast("date")).alias("a")).first().a
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == 25


def test_distances_clamp_and_keep_nulls(spark):
    pts = [(0, 0, 0, 1), (0, 0, 0, 180), (45.123456, -93.5, 45.123456, -93.5), (None, 0, 0, 1)]
    df = spark.createDataFrame(
        [tuple(None if v is None else Decimal(str(v)) for v in p) for p in pts],
        "lat decimal(9,6), long decimal(9,6), merch_lat decimal(9,6), merch_long decimal(9,6)",
    )
    got = df.select(geo.location_diff().alias("d"), geo.cosine_miles().alias("c"),
                    geo.haversine_miles().alias("h")).collect()
    assert got[0].d == Decimal("1.000000") and abs(got[0].h - 69.0976) < 1e-3 and abs(got[0].c - 69.0976) < 1e-3
    assert abs(got[1].h - 12437.5653) < 1e-3
    assert not math.isnan(got[2].c) and got[2].c < 1e-3 and got[2].h < 1e-3
    assert got[3].d is None and got[3].c is None and got[3].h is None


def test_box_plot_figures_and_outliers(spark):
    rows = [dict(trans_num=str(a), amt=Decimal(a), is_fraud=False) for a in ["1", "2", "3", "4", "100", "2000"]]
    tx = tx_frame(spark, rows)
    box = distribution.amount_box_stats(tx).first()
    assert (box.n, box.q1, box.median, box.q3, box.whisker_low, box.whisker_high) == (5, 2.0, 3.0, 4.0, 1.0, 4.0)
    assert [r.amt for r in distribution.amount_outliers(tx).collect()] == [Decimal("100.00")]
