"""Conformed names, monthly figures and homes under several ids. All rows are made up."""

import datetime as dt
import math
import random
from collections import defaultdict
from statistics import median

from propcast.operators.homes import same_home_listings
from propcast.operators.names import conform_listings
from propcast.operators.trends import backtest_estimates, like_for_like_prices
from propcast.schemas import FEED_ROW

NEW_YEAR = dt.datetime(2024, 1, 1)


def _row(listing, price=5.0, location="Quan 1", listed="2024-01-05 00:00:00", kind="House", area=50.0, days=0.0, lat=None, lon=None):
    return (listing, price, area, kind, location, lat, lon, listed, 1, 1, "file", NEW_YEAR + dt.timedelta(days=days))


def test_names_get_their_most_frequent_spelling(spark):
    places = ["Quan 1", "Quan 1", "Quận 1", "quan  1 ", "Quận 1", "Đống Đa", "Dong Da", None, " "]
    rows = [_row("a", location=p, kind="Land" if i % 2 else " land") for i, p in enumerate(places)]
    rows += [_row("b", location=None, kind=None), _row("c", location=" ", kind="Villa"), _row("c", location="Ba Dinh", kind="")]
    feed = spark.createDataFrame(rows, FEED_ROW)
    got = conform_listings(feed)
    names = {(r.property_id, r.location): r.district for r in got.collect()}
    assert got.count() == len(rows)
    assert {names["a", p] for p in places[:5]} == {"Quan 1"}
    assert names["a", "Đống Đa"] == names["a", "Dong Da"] == "Dong Da"  # equally frequent: the least text
    assert names["a", None] == names["a", " "] == "Quan 1"
    assert names["b", None] is None and names["c", " "] == "Ba Dinh"
    assert {r.standard_type for r in got.collect() if r.property_id == "a"} == {" land"}
    assert {r.standard_type for r in got.collect() if r.property_id == "c"} == {"Villa"}
    again = conform_listings(got.withColumns({"location": got.district, "property_type": got.standard_type}).select(*feed.columns))
    assert again.filter("NOT (location <=> district AND property_type <=> standard_type)").isEmpty()
    assert conform_listings(feed.limit(0)).isEmpty()


def test_price_index_compares_listings_with_themselves(spark):
    rows = [
        _row("a", 4.0), _row("a", 6.0), _row("b", 10.0), _row("c", 1.0),
        _row("a", 10.0, "quan 1", "2024-02-01T00:00:00Z"), _row("b", 10.0, listed="2024-02-29 23:59:59"),
        _row("c", 2.1, listed="2024-02-03 00:00:00"), _row("d", 9.0, listed="2024-02-03 00:00:00"),
        _row("a", 5.0, listed="2024-04-01 00:00:00"), _row("a", 4.0, listed="2024-05-01 00:00:00"),
        _row("e", 5.0, listed="today"), _row("f", -1.0),
    ]
    got = [tuple(r) for r in like_for_like_prices(spark.createDataFrame(rows, FEED_ROW)).orderBy("month").collect()]
    root = math.sqrt(2)
    want = [(1, 0, None, 100), (2, 2, root, 100 * root), (4, 0, None, 100 * root), (5, 1, 0.8, 80 * root)]
    assert [(d, m.month, n) for d, m, n, _, _ in got] == [("Quan 1", m, n) for m, n, _, _ in want]
    for (*_, change, index), (*_, right, level) in zip(got, want, strict=True):
        assert (change is None) == (right is None) and math.isclose(change or 1, right or 1) and math.isclose(index, level)


def test_publications_are_judged_by_what_was_known(spark):
    rng = random.Random(3)
    rows = [_row(rng.choice("aaab"), rng.choice([1.0, 2.0, 4.0, 0.0]), days=rng.randrange(400) / 4) for _ in range(300)]
    scores = [
        (rng.choice("abc"), rng.choice([1.0, 1.5, 3.0, None, float("nan")]), rng.choice(["v1", "v2"]), NEW_YEAR + dt.timedelta(days=5 + rng.randrange(300) / 4))
        for _ in range(60)
    ]
    scores += scores[:20]
    got = backtest_estimates(
        spark.createDataFrame(rows, FEED_ROW),
        spark.createDataFrame(scores, "property_id string, predicted_price double, model_version string, scored_at timestamp"),
    )
    want = defaultdict(list)
    for version in ("v1", "v2"):
        for row in rows:
            known = [(t, p) for i, p, v, t in scores if (i, v) == (row[0], version) and p is not None and p == p and t <= row[11]]
            if known and row[1] > 0:
                want[version, row[11].date().replace(day=1)].append(round(100 - abs(row[1] - max(known)[1]) / row[1] * 100, 1))
    assert {(r.model_version, r.month): r.n_rows for r in got.collect()} == {k: len(v) for k, v in want.items()}
    for r in got.collect():
        values = want[r.model_version, r.month]
        assert math.isclose(r.median_accuracy, median(values), abs_tol=1e-9)
        assert math.isclose(r.mean_accuracy, sum(values) / len(values), abs_tol=1e-9)


def test_homes_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    rows = []
    for i in range(500):
        lat, lon = 10 + rng.randrange(-9, 9) * 250e-6, rng.choice([-1, 1]) * rng.randrange(4) * 501e-6
        rows.append(_row(str(i), rng.choice([1.0, 1.1, 1.21, 1.100001, 3.0, 3.2, 1e-9, 1e25]), area=30 + rng.randrange(60) / 2, lat=round(lat, 6), lon=round(lon, 6)))
    rows += [_row("x", lat=0.0, lon=0.0), _row("y", lat=0.0, lon=0.0), _row("z", lat=float("nan"), lon=1.0), _row("w", lat=None, lon=1.0)]
    home = {r[0]: r[0] for r in rows}
    measures = [(r[0], round(r[5] * 1e6), round(r[6] * 1e6), round(r[2] * 10), round(r[1] * 1e6)) for r in rows[:500]]
    changed = True
    links = [
        (a[0], b[0]) for a in measures for b in measures
        if abs(a[1] - b[1]) <= 500 and abs(a[2] - b[2]) <= 500 and abs(a[3] - b[3]) <= 10 and 10 * max(a[4], b[4]) <= 11 * min(a[4], b[4])
    ]
    while changed:
        changed = False
        for a, b in links:
            if home[a] < home[b]:
                home[b], changed = home[a], True
    sizes = defaultdict(int)
    for h in home.values():
        sizes[h] += 1
    got = {tuple(r) for r in same_home_listings(spark.createDataFrame(rows, FEED_ROW)).collect()}
    assert got == {(i, h, sizes[h]) for i, h in home.items() if sizes[h] > 1}
    assert 10 < len({h for _, h, _ in got}) < 400
