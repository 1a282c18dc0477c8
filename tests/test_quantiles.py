import math
import random

import numpy as np

from propcast.operators import reports
from propcast.operators.quantiles import exact_quantiles


def test_exact_quantiles_match_numpy_with_a_hot_group(spark):
    rnd = random.Random(7)
    rows = [("hot", float(rnd.randint(0, 500))) for _ in range(3000)]
    rows += [("b", float(v)) for v in (5, 1, 3)]
    rows += [("one", 2.5), ("nulls", None), (None, 4.0), (None, 8.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(6)
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", {"q1": 0.25, "med": 0.5, "q3": 0.75}).collect()}
    assert "nulls" not in got
    for g in ("hot", "b", "one", None):
        vals = np.array([v for k, v in rows if k == g and v is not None])
        for name, p in (("q1", 0.25), ("med", 0.5), ("q3", 0.75)):
            assert math.isclose(getattr(got[g], name), float(np.quantile(vals, p)), rel_tol=1e-12)


def test_exact_quantiles_do_not_depend_on_the_plan(spark):
    rows = [(f"g{i % 3}", float(i * 7919 % 1000)) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(6)
    settings = {"spark.sql.exchange.reuse": "false", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        got = {r.g: r.med for r in exact_quantiles(df, ["g"], "v", {"med": 0.5}).collect()}
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert got == {g: float(np.median([v for k, v in rows if k == g])) for g in ("g0", "g1", "g2")}


def test_box_stats_whiskers_and_outliers(spark):
    vals = [1.0, 2.0, 3.0, 4.0, 5.0, 100.0]
    df = spark.createDataFrame([("a", v) for v in vals], "k string, v double")
    r = reports.box_stats(df, ["k"], "v").first()
    q1, q3 = np.quantile(vals, 0.25), np.quantile(vals, 0.75)
    iqr = q3 - q1
    assert (r.q1, r.q3, r.n) == (q1, q3, 6)
    assert r.upper_whisker == max(v for v in vals if v <= q3 + 1.5 * iqr)
    assert r.n_outliers == 1


def test_histogram_counts_every_value_once(spark):
    vals = [0.0, 1.0, 1.5, 9.99, 10.0, math.nan]
    df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "x double")
    rows = reports.histogram(df, "x", bins=5).collect()
    assert [r.bin for r in rows] == [1, 2, 3, 4, 5]
    assert sum(r["count"] for r in rows) == 5
    assert rows[-1]["count"] == 2 and rows[-1].bin_high == 10.0
    assert rows[0]["count"] == 3
