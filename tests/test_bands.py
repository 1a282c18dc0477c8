import math

from pyspark.sql import functions as F

from propcast.functions import bands


def test_price_and_area_bands_at_edges(spark):
    rows = [(None,), (math.nan,), (2.99,), (3.0,), (7.99,), (8.0,), (50.0,), (100.0,), (-1.0,)]
    df = spark.createDataFrame(rows, "v double")
    out = df.select(
        "v",
        bands.price_category("v").alias("p"),
        bands.price_category("v", "dashboard").alias("pd"),
        bands.area_category("v").alias("a"),
        bands.luxury_flag("v").alias("lux"),
    ).collect()
    got = {(None if r.v is None else ("nan" if math.isnan(r.v) else r.v)): (r.p, r.pd, r.a, r.lux) for r in out}
    assert got[None] == (None, None, None, None)
    assert got["nan"] == (None, None, None, None)
    assert got[2.99] == ("Budget", "Budget", "Small", False)
    assert got[3.0] == ("Mid-range", "Budget", "Small", False)
    assert got[8.0] == ("Premium", "Mid-range", "Small", False)
    assert got[50.0] == ("Premium", "Premium", "Medium", True)
    assert got[100.0] == ("Premium", "Premium", "Large", True)
    assert got[-1.0] == ("Budget", "Budget", "Small", False)


def test_value_rating_thresholds(spark):
    df = spark.createDataFrame([(49_999_999.0,), (50_000_000.0,), (80_000_000.0,), (120_000_000.0,)], "v double")
    got = [r[0] for r in df.select(bands.value_rating("v")).collect()]
    assert got == ["Excellent Value", "Good Value", "Fair Value", "Premium"]


def test_band_needs_matching_labels():
    import pytest

    with pytest.raises(ValueError):
        bands.band(F.col("v"), (1.0,), ("a",))
