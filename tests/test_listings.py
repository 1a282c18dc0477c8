import datetime as dt
import math

from pyspark.sql import functions as F

from propcast.operators import listings

FEED = (
    "property_id string, price_millions double, area_sqm double, property_type string, location string,"
    " latitude double, longitude double, listing_timestamp string"
)


def _feed(spark, rows):
    return spark.createDataFrame(rows, FEED)


def test_validity_and_rejects_cover_the_input(spark):
    rows = [
        ("1", 5.0, 50.0, "House", "Quan 1", 10.7, 106.7, "2024-03-01 10:00:00"),
        ("2", None, 50.0, "House", "Quan 1", 10.7, 106.7, None),
        ("3", math.nan, 50.0, "House", "Quan 1", 10.7, 106.7, ""),
        ("4", 5.0, 0.0, "Land", None, None, None, "01/03/2024"),
        ("5", -2.0, math.nan, "Land", None, 0.0, 0.0, "2024-03-01T10:00:00Z"),
        ("5", -2.0, math.nan, "Land", None, 0.0, 0.0, "2024-03-01T10:00:00Z"),
    ]
    df = _feed(spark, rows)
    valid = listings.valid_listings(df)
    rejected = listings.rejected_listings(df)
    assert [r.property_id for r in valid.collect()] == ["1"]
    reasons = sorted((r.property_id, r.reason) for r in rejected.collect())
    assert reasons == [("2", "price"), ("3", "price"), ("4", "area"), ("5", "price"), ("5", "price")]
    assert valid.count() + rejected.count() == df.count()


def test_enrich_rounds_unit_price_and_uses_fixed_clock(spark):
    clock = dt.datetime(2024, 5, 1, 12, 0, 0)
    df = _feed(spark, [("1", 3.0, 70.0, "Apartment", "Ba Dinh", 21.0, 105.8, "2024-01-02 03:04:05")])
    row = listings.enrich_listings(df, clock=clock).first()
    assert row.price_per_sqm == round(3.0e6 / 70.0)
    assert (row.area_category, row.price_category) == ("Medium", "Mid-range")
    assert row.processed_timestamp == clock


def test_listing_dates_accept_only_known_forms(spark):
    rows = [
        ("1", "2024-01-02 03:04:05"),
        ("2", "2024-01-02T03:04:05Z"),
        ("3", "02/01/2024"),
        ("4", ""),
        ("5", None),
        ("6", "2024-13-40 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "property_id string, listing_timestamp string")
    got = {r.property_id: r for r in listings.listing_dates(df).collect()}
    assert got["1"].listing_date == dt.date(2024, 1, 2)
    assert got["1"].listing_ts_text == "2024-01-02 03:04:05"
    assert got["2"].listing_date == dt.date(2024, 1, 2) and got["2"].listing_ts is None
    for pid in "3456":
        assert got[pid].listing_date is None and got[pid].listing_ts is None


def test_latest_estimate_skips_unusable_and_breaks_ties_by_price(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    est = spark.createDataFrame(
        [
            ("1", "rf-2024.3", 4.0, t1),
            ("1", "rf-2024.3", 5.0, t2),
            ("1", "rf-2024.3", 6.0, t2),
            ("1", "rf-2024.3", math.nan, dt.datetime(2024, 3, 1)),
            ("1", "rf-2024.3", None, dt.datetime(2024, 3, 1)),
            ("1", "rf-2024.2", 9.0, dt.datetime(2024, 4, 1)),
            ("2", "rf-2024.3", None, t1),
        ],
        "property_id string, model_version string, predicted_price double, scored_at timestamp",
    )
    got = {r.property_id: r.predicted_price for r in listings.latest_estimates(est).collect()}
    assert got == {"1": 6.0}
    valid = spark.createDataFrame([("1", 5.0), ("2", 4.0), ("3", 0.5)], "property_id string, price_millions double")
    acc = {r.property_id: r.prediction_accuracy for r in listings.with_estimates(valid, est).collect()}
    assert acc == {"1": 80.0, "2": None, "3": None}


def test_unit_price_is_null_for_zero_or_nan_area(spark):
    df = spark.createDataFrame([(1.0, 0.0), (1.0, math.nan), (2.0, 4.0)], "price_millions double, area_sqm double")
    got = [r[0] for r in df.select(listings.unit_price()).collect()]
    assert got == [None, None, 500_000.0]


def test_optional_columns_fill_missing_with_typed_nulls(spark):
    df = spark.createDataFrame([("1", 1.0, "extra")], "property_id string, price_millions double, junk string")
    out = listings.optional_columns(df)
    assert "junk" not in out.columns
    assert out.schema["bedrooms"].dataType.simpleString() in ("int", "bigint")
    assert out.select(F.col("bedrooms").isNull()).first()[0]


def test_late_arrivals_by_district_and_week(spark):
    rows = [
        ("A", "2024-03-10 08:00:00", "2024-03-12T20:00:00Z"),
        ("A", "2024-03-09T08:00:00Z", "2024-03-10T08:00:00Z"),
        ("A", "10/03/2024", "2024-05-01T00:00:00Z"),
        ("A", "2024-02-31 08:00:00", "2024-05-01T00:00:00Z"),
        ("B", "2024-03-10 08:00:00", "2024-03-10T09:00:00Z"),
    ]
    feed = spark.createDataFrame(rows, "location string, listing_timestamp string, a string")
    feed = feed.withColumn("arrived_at", F.col("a").cast("timestamp"))
    got = [tuple(map(str, r)) for r in listings.late_arrivals(feed).collect()]
    assert got == [("A", "2024-03-04", "1", "2", "60.0")]


def test_rejected_and_valid_listings_make_up_the_feed(spark, small_dir):
    feed = spark.read.parquet(f"{small_dir}/listing_feed.parquet")
    rejected = listings.rejected_listings(feed)
    assert rejected.columns == [*feed.columns, "reason"]
    parts = rejected.drop("reason").unionByName(listings.valid_listings(feed))
    assert parts.count() == feed.count() and parts.exceptAll(feed).isEmpty()
    assert {r.reason for r in rejected.select("reason").distinct().collect()} <= {"price", "area"}


def test_price_history_has_a_period_for_each_price(spark):
    days = [dt.datetime(2024, 1, d) for d in (1, 2, 3, 4)]
    # Day 3 lands twice, once with a smaller price; the row without area is not valid.
    rows = [("1", 10.0, days[0]), ("1", 10.0, days[1]), ("1", 8.0, days[2]), ("1", 7.0, days[2]), ("1", 10.0, days[3])]
    feed = spark.createDataFrame(rows[::-1] + rows, "property_id string, price_millions double, arrived_at timestamp")
    feed = feed.withColumn("area_sqm", F.lit(50.0)).unionByName(
        feed.where("price_millions = 7").withColumn("price_millions", F.lit(99.0)).withColumn("area_sqm", F.lit(0.0))
    )
    got = [tuple(r)[1:] for r in listings.price_history(feed).orderBy("valid_from").collect()]
    assert got == [(10.0, days[0], days[2], None), (8.0, days[2], days[3], -20.0), (10.0, days[3], None, 25.0)]
