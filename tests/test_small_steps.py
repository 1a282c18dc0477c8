"""Small steps of the listing jobs over made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from propcast.operators import models, reports
from propcast.schemas import FEED_ROW

NAN = float("nan")


def test_labels_are_numbered_by_frequency_then_text(spark):
    labels = ["b", "a", "c", "c", None]
    got = models.index_labels(spark.createDataFrame([(x,) for x in labels], "label string")).collect()
    assert sorted((r.label, r.label_index) for r in got) == [("a", 1.0), ("b", 2.0), ("c", 0.0), ("c", 0.0)]


def test_split_depends_on_values_and_seed_only(spark):
    rows = spark.range(5000).select(F.col("id").cast("string").alias("property_id"), *(F.lit(None).cast(f.dataType).alias(f.name) for f in FEED_ROW.fields[1:]))
    split = lambda frame, **how: {r.property_id: r.split for r in models.with_split(frame, **how).collect()}
    first = split(rows)
    assert first == split(rows.repartition(7)) and first != split(rows, seed=1)
    assert 0.77 < sum(s == "train" for s in first.values()) / 5000 < 0.83


def test_stored_summary_and_range_of_predictions(spark):
    rows = [("x", "House", 1.0, 10.0, 7.0, 9.5), ("x", "House", 2.0, 20.0, None, None), (None, "Land", 4.0, 30.0, 3.0, 0.5)]
    frame = spark.createDataFrame(
        rows, "location string, property_type string, price_millions double, area_sqm double, price_per_sqm double, predicted_price double"
    )
    assert {tuple(r) for r in reports.summary_stats(frame).collect()} == {("x", "House", 2, 1.5, 15.0, 7.0), (None, "Land", 1, 4.0, 30.0, 3.0)}
    assert tuple(reports.prediction_range(frame).first()) == (0.5, 9.5)
    assert tuple(reports.prediction_range(frame.limit(0)).first()) == (None, None)
    assert reports.preview(frame, 2).count() == 2 and reports.preview(frame).count() == 3
