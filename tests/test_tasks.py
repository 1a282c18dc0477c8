"""Where rows are worked on: in plain SQL, over all tasks, and moved only if they have to be."""

from __future__ import annotations

import pytest
from propcast.operators import joins
from propcast.operators.names import conform_listings


def plan(frame):
    return frame._jdf.queryExecution().toString()


def test_only_rows_with_gaps_are_moved_for_their_names(spark, monkeypatch):
    rows = [("a", "Quan 1", "House"), ("a", "quan 1 ", None), ("a", "Quan 1", " "), ("b", None, "house"), ("b", "X", "House"), ("c", None, None)]
    feed = spark.createDataFrame(rows, "property_id string, location string, property_type string")
    few = conform_listings(feed)
    want = sorted([("Quan 1", "House")] * 3 + [("X", "House")] * 2) + [(None, None)]
    found = lambda frame: sorted(map(tuple, frame.select("district", "standard_type").collect()), key=lambda x: (x[0] is None, x))
    assert found(few) == want
    assert "strategy=broadcast" in plan(few)
    monkeypatch.setattr(joins, "FEW_ROWS", 0)
    assert found(conform_listings(feed)) == want
