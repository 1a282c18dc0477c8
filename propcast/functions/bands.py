"""Banding of numbers into named categories by strict less-than thresholds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col

# Size bands (m²) and price bands (millions of VND): the stream preset is the
# default, the dashboard preset is the alternative.
AREA_LABELS = ("Small", "Medium", "Large")
PRICE_LABELS = ("Budget", "Mid-range", "Premium")
AREA_THRESHOLDS = {"stream": (50.0, 100.0), "dashboard": (60.0, 120.0)}
PRICE_THRESHOLDS = {"stream": (3.0, 8.0), "dashboard": (5.0, 12.0)}

# Value rating of price per m² (VND).
VALUE_THRESHOLDS = (50_000_000.0, 80_000_000.0, 120_000_000.0)
VALUE_LABELS = ("Excellent Value", "Good Value", "Fair Value", "Premium")

LUXURY_PRICE_MILLIONS = 15.0


def band(c: str | Column, thresholds: Sequence[float], labels: Sequence[str]) -> Column:
    """labels[i] for the first threshold the value is below, else the last
    label; NULL for NULL or NaN."""
    if len(labels) != len(thresholds) + 1:
        raise ValueError("need one more label than thresholds")
    c = col(c)
    expr = F.when(c.isNull() | F.isnan(c), F.lit(None).cast("string"))
    for t, label in zip(thresholds, labels):
        expr = expr.when(c < F.lit(float(t)), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def area_category(c: str | Column = "area_sqm", preset: str = "stream") -> Column:
    return band(c, AREA_THRESHOLDS[preset], AREA_LABELS)


def price_category(c: str | Column = "price_millions", preset: str = "stream") -> Column:
    return band(c, PRICE_THRESHOLDS[preset], PRICE_LABELS)


def value_rating(c: str | Column = "price_per_sqm") -> Column:
    return band(c, VALUE_THRESHOLDS, VALUE_LABELS)


def luxury_flag(c: str | Column = "price_millions", above: float = LUXURY_PRICE_MILLIONS) -> Column:
    c = col(c)
    return F.when(~F.isnan(c), c > F.lit(float(above)))
