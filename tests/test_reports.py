import pytest

from propcast.functions.geo import geodesic_km
from propcast.operators import reports


@pytest.fixture(scope="module")
def analytics(spark):
    rows = [
        ("A", "House", "Premium", 10.0, 50.0, 200000.0, True, 90.0),
        ("A", "House", "Budget", 2.0, 40.0, 50000.0, False, None),
        ("A", "Land", "Budget", 1.0, 100.0, 10000.0, False, 70.0),
        (None, "House", "Mid-range", 4.0, 60.0, 66667.0, False, 80.0),
    ]
    return spark.createDataFrame(
        rows,
        "location string, property_type string, price_category string, price_millions double, area_sqm double,"
        " price_per_sqm double, is_luxury boolean, prediction_accuracy double",
    )


def test_segment_summary_and_its_order(analytics):
    want = [
        (None, "House", 1, 4.0, 60.0, 66667.0, 0),
        ("A", "House", 2, 6.0, 45.0, 125000.0, 1),
        ("A", "Land", 1, 1.0, 100.0, 10000.0, 0),
    ]
    summary = reports.segment_summary(analytics)
    assert [tuple(r) for r in summary.collect()] == want
    assert [tuple(r) for r in reports.ordered_report(summary).collect()] == [(i + 1, *r) for i, r in enumerate(want)]


def test_market_kpis(analytics):
    want = (4, 4.25, 3.0, 62.5, 1, 25.0, 80.0)
    assert tuple(reports.market_kpis(analytics).first()) == want
    assert tuple(reports.market_kpis(analytics, analytics.select("price_millions")).first()) == want
    assert tuple(reports.market_kpis(analytics.limit(0)).first()) == (0, None, None, None, 0, None, None)


def test_market_overview(analytics):
    assert tuple(reports.market_overview(analytics).first()) == (4, 4.25, 2.0, 1.0, 10.0, 62.5, 1, 1, 80.0)


def test_category_rollup_has_every_level(analytics):
    got = sorted((tuple(r) for r in reports.category_rollup(analytics).collect()), key=str)
    assert got == [
        (0, None, None, None, 3),
        (1, "A", None, None, 3),
        (2, "A", "House", None, 2),
        (2, "A", "Land", None, 1),
        (3, "A", "House", "Budget", 1),
        (3, "A", "House", "Premium", 1),
        (3, "A", "Land", "Budget", 1),
    ]


def test_best_value_ranks_by_unit_price_then_id(spark):
    rows = [("3", 60.0, 500.0), ("2", 60.0, 500.0), ("1", 80.0, 900.0), ("4", 50.0, 1.0), ("5", 70.0, 100.0)]
    frame = spark.createDataFrame(rows, "property_id string, area_sqm double, price_per_sqm double")
    frame = frame.selectExpr("*", "'A' AS location", "'House' AS property_type", "1D AS price_millions")
    got = reports.best_value_top_k(frame, k=3).collect()
    assert [(r["rank"], r.property_id) for r in got] == [(1, "5"), (2, "2"), (3, "3")]


def test_geodesic_equals_published_distances(spark):
    # A degree of the equator, a quarter of a meridian, and a surveyed line in Australia.
    lines = [
        (0.0, 0.0, 0.0, 1.0, 111.319490793),
        (0.0, 0.0, 90.0, 0.0, 10001.965729),
        (-37.951033417, 144.424867889, -37.652821139, 143.926495528, 54.972271),
    ]
    frame = spark.createDataFrame(lines, "a double, b double, c double, d double, km double")
    for got, want in frame.select(geodesic_km("a", "b", "c", "d"), "km").collect():
        assert got == pytest.approx(want, rel=1e-7)
