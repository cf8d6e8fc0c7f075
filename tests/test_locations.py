"""Location outliers against a brute-force computation on made-up payments."""

from __future__ import annotations

import math
from decimal import Decimal

from paysight.operators.locations import merchant_location_outliers
from tests.rows import tx_frame


def _haversine(lat1, lon1, lat2, lon2):
    p1, p2, l1, l2 = map(math.radians, (lat1, lat2, lon1, lon2))
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((l2 - l1) / 2) ** 2
    return 2 * 3959 * math.asin(min(1.0, math.sqrt(h)))


def test_far_payment_is_found_and_matches_brute_force(spark):
    # Made-up card: ten payments around (45, -100), one far away, one without a location.
    points = [(45 + 0.01 * i, -100 - 0.01 * i) for i in range(10)] + [(40.0, -80.0)]
    rows = [dict(cc_num=1, trans_num=f"t{i}", merch_lat=Decimal(f"{a:.6f}"), merch_long=Decimal(f"{b:.6f}"),
                 amt=Decimal("1.00")) for i, (a, b) in enumerate(points)]
    rows.append(dict(cc_num=1, trans_num="nowhere"))
    rows.append(dict(cc_num=2, trans_num="alone", merch_lat=Decimal("10"), merch_long=Decimal("10")))
    got = merchant_location_outliers(tx_frame(spark, rows)).collect()

    clat = sum(a for a, _ in points) / len(points)
    clon = sum(b for _, b in points) / len(points)
    dists = [_haversine(clat, clon, a, b) for a, b in points]
    spread = sum(dists) / len(dists)
    deviation = math.sqrt(sum((d - spread) ** 2 for d in dists) / len(dists))
    want = [f"t{i}" for i, d in enumerate(dists) if d > spread + 2 * deviation and d > 50]
    assert want == ["t10"]
    assert [r.trans_num for r in got] == want
    assert abs(got[0].distance_miles - dists[-1]) < 1e-6 and abs(got[0].card_spread_miles - spread) < 1e-6
