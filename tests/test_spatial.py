import math
import random

import pytest

from propcast.functions.geo import geodesic_km


def _haversine_km(a, b):
    (lat1, lon1), (lat2, lon2) = a, b
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dp, dl = p2 - p1, math.radians(lon2 - lon1)
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6371.0088 * math.asin(math.sqrt(h))


def test_geodesic_close_to_sphere_and_null_for_bad_points(spark):
    pairs = [(10.77653, 106.700981, 10.80, 106.65), (21.03, 105.85, 10.77, 106.70), (10.0, 106.0, 10.0, 106.0)]
    df = spark.createDataFrame(pairs + [(math.nan, 1.0, 1.0, 1.0), (95.0, 1.0, 1.0, 1.0)], "a double, b double, c double, d double")
    got = [r[0] for r in df.select(geodesic_km("a", "b", "c", "d")).collect()]
    for (a, b, c, d), km in zip(pairs, got):
        ref = _haversine_km((a, b), (c, d))
        assert abs(km - ref) <= 0.005 * ref + 1e-9
    assert got[3:] == [None, None]
