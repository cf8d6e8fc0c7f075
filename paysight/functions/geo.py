"""Home-to-merchant offsets and great-circle distances.

Both formulas clamp their inverse-trigonometric argument, so rounding just past 1 never
turns a distance into NaN; a NULL coordinate gives a NULL distance.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth radius in miles used by the distance formulas.
EARTH_RADIUS_MILES = 3959.0


def _clamp(x: Column, low: float, high: float) -> Column:
    # ``when`` keeps NULL as NULL, unlike ``least``/``greatest`` which skip it.
    return F.when(x > high, F.lit(high)).when(x < low, F.lit(low)).otherwise(x)


def location_diff(lat="lat", lon="long", lat2="merch_lat", lon2="merch_long") -> Column:
    """|lat - lat2| + |lon - lon2| in exact decimal degrees."""
    return F.abs(F.col(lat) - F.col(lat2)) + F.abs(F.col(lon) - F.col(lon2))


def cosine_miles(lat="lat", lon="long", lat2="merch_lat", lon2="merch_long") -> Column:
    """Spherical law of cosines distance in miles."""
    p1, p2 = F.radians(F.col(lat)), F.radians(F.col(lat2))
    dl = F.radians(F.col(lon2)) - F.radians(F.col(lon))
    x = F.cos(p1) * F.cos(p2) * F.cos(dl) + F.sin(p1) * F.sin(p2)
    return F.lit(EARTH_RADIUS_MILES) * F.acos(_clamp(x, -1.0, 1.0))


def haversine_miles(lat="lat", lon="long", lat2="merch_lat", lon2="merch_long") -> Column:
    """Haversine distance in miles."""
    p1, p2 = F.radians(F.col(lat)), F.radians(F.col(lat2))
    l1, l2 = F.radians(F.col(lon)), F.radians(F.col(lon2))
    h = F.pow(F.sin((p2 - p1) / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin((l2 - l1) / 2), 2)
    root = F.sqrt(h)
    return F.lit(2 * EARTH_RADIUS_MILES) * F.asin(F.when(root > 1, F.lit(1.0)).otherwise(root))
