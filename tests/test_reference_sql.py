"""Each market report equals its DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from propcast.plans import market, reference_sql

TABLES = ("listing_feed", "price_estimates", "raw_listings", "pois", "gazetteer", "segment_labels")
JOBS = {
    "segment_prices": market.segment_prices,
    "record_count": market.record_count,
    "type_distribution": market.type_distribution,
    "category_counts": market.category_counts,
    "daily_trends": market.daily_trends,
    "location_summary": market.location_summary,
    "price_box_stats": market.price_box_stats,
    "regression_rmse": market.regression_rmse,
}


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.date()
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x) if not isinstance(x, float) else f"{x:.6g}") for x in row)


def _last_place(x: float) -> float:
    text = repr(x)
    if "e" in text or "." not in text:
        return 0.0
    decimals = len(text.split(".")[1])
    return 10.0**-decimals if decimals <= 2 else 0.0


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6):
            return True
        # A mean that falls exactly on a rounding tie may round either way,
        # depending on the order in which the values were summed.
        unit = max(_last_place(a), _last_place(b))
        return unit > 0 and abs(a - b) <= unit * 1.000001
    return a == b


@pytest.fixture(scope="module")
def con(mid_dir):
    c = duckdb.connect()
    for t in TABLES:
        path = os.path.join(mid_dir, f"{t}.parquet")
        if os.path.exists(path):
            c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    yield c
    c.close()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, mid_dir, con, name):
    sql = reference_sql.all_sql()[name]
    df = JOBS[name](spark, mid_dir)
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    want = [tuple(_norm(v) for v in r) for r in res.fetchall()]
    assert cols == df.columns
    assert len(got) == len(want)
    for g, w in zip(sorted(got, key=_key), sorted(want, key=_key)):
        assert all(_same(a, b) for a, b in zip(g, w)), (g, w)
