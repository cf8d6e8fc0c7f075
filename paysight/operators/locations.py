"""Payments made far from where the card usually pays.

A card's *merchant centre* is the mean merchant latitude and longitude of its payments,
and its *spread* the mean haversine distance of those merchants from the centre. A payment
is a location outlier when its distance exceeds the spread by more than ``factor`` standard
deviations of the card's distances, and ``min_miles`` miles: a card used far from its usual area.

The card statistics come from partial aggregates whatever a card's share of the payments.
They are joined back to the payments on the card (two joins): broadcast when their stored
size allows it, otherwise by a shuffle whose skewed partitions adaptive execution splits. It
can't do so where the next step groups by the same card, so the distances are stored between
the first join and the second aggregate, which also measures them only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysight.functions.geo import haversine_miles
from paysight.schema import TIME
from paysight.settings import broadcast_if_small, store_lookup

DEFAULT_FACTOR = 2.0
DEFAULT_MIN_MILES = 50.0


def merchant_location_outliers(
    tx: DataFrame, factor: float = DEFAULT_FACTOR, min_miles: float = DEFAULT_MIN_MILES
) -> DataFrame:
    """cc_num, trans_num, time, amt, is_fraud, distance from the card's centre and the card's spread."""
    located = tx.where(F.col("merch_lat").isNotNull() & F.col("merch_long").isNotNull()).select(
        "cc_num", "trans_num", TIME, "amt", "is_fraud",
        F.col("merch_lat").cast("double").alias("_lat"), F.col("merch_long").cast("double").alias("_lon"),
    )
    centres = broadcast_if_small(
        located.groupBy("cc_num").agg(F.avg("_lat").alias("_clat"), F.avg("_lon").alias("_clon"))
    )
    distance = haversine_miles("_clat", "_clon", "_lat", "_lon")
    measured = store_lookup(
        located.join(centres, "cc_num").withColumn("distance_miles", distance).drop("_lat", "_lon", "_clat", "_clon")
    )
    spreads = broadcast_if_small(
        measured.groupBy("cc_num").agg(
            F.avg("distance_miles").alias("card_spread_miles"), F.stddev_pop("distance_miles").alias("_deviation")
        )
    )
    return (
        measured.join(spreads, "cc_num")
        .where((F.col("distance_miles") > F.col("card_spread_miles") + F.lit(factor) * F.col("_deviation"))
               & (F.col("distance_miles") > F.lit(min_miles)))
        .select("cc_num", "trans_num", TIME, "amt", "is_fraud", "distance_miles", "card_spread_miles")
    )
