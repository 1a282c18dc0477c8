"""Homes that are advertised under several listing ids."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import is_number
from ..session import settled
from .components import components

NEAR = 500  # millionths of a degree
AREA = 10  # tenths of a square metre
PRICE_STEP = math.log(1.09)  # prices of one step differ by less than the 10 % allowed, whatever the rounding
BOX = ["_y", "_x", "_a", "_p"]


def _measured(listings: DataFrame) -> DataFrame:
    """Listings with whole-number place, area and price, and the box that these lie in."""
    whole = lambda c, digits: F.round(F.round(c, digits) * 10**digits).try_cast("long")
    rows = listings.filter(
        is_number("latitude") & is_number("longitude") & ((F.col("latitude") != 0) | (F.col("longitude") != 0))
    ).select(
        "property_id",
        whole("latitude", 6).alias("lat"),
        whole("longitude", 6).alias("lon"),
        whole("area_sqm", 1).alias("area"),
        F.round(F.round("price_millions", 6) * 1e6).try_cast("decimal(36,0)").alias("price"),
    ).dropna()
    step = F.when(F.col("price") > 0, F.floor(F.ln(F.col("price").cast("double")) / PRICE_STEP)).otherwise(-1)
    box = lambda c, reach: F.floor(F.col(c) / (reach + 1))
    return rows.select("*", box("lat", NEAR).alias("_y"), box("lon", NEAR).alias("_x"), box("area", AREA).alias("_a"), step.alias("_p"))


def _meeting(points: DataFrame) -> DataFrame:
    """Pairs of boxes (by their least ids) that hold listings which are alike.

    Points meet in cells wider than the reach: one side in its own cell, the other in all cells within reach.
    """
    sides = (("lat", NEAR, 4 * NEAR), ("lon", NEAR, 4 * NEAR), ("area", AREA, 4 * AREA), ("_p", 2, 8))
    cell = lambda c, width: F.floor(c / width)
    own, near = points, points
    for name, reach, width in sides:
        own = own.withColumn(f"_c{name}", cell(F.col(name), width))
        near = near.withColumn(f"_c{name}", F.explode(F.sequence(cell(F.col(name) - reach, width), cell(F.col(name) + reach, width))))
    close = lambda c, reach: F.abs(F.col(f"a.{c}") - F.col(f"b.{c}")) <= reach
    alike: Column = (
        (F.col("a.first") < F.col("b.first")) & close("lat", NEAR) & close("lon", NEAR) & close("area", AREA)
        & (10 * F.greatest("a.low", "b.low") <= 11 * F.least("a.high", "b.high"))
    )
    for name, _, _ in sides:
        alike = alike & (F.col(f"a._c{name}") == F.col(f"b._c{name}"))
    return own.alias("a").join(near.alias("b"), alike).select(F.col("a.first").alias("a"), F.col("b.first").alias("b")).distinct()


def same_home_listings(listings: DataFrame) -> DataFrame:
    """Groups of listings that seem to be one home: property_id, home_id (the least id of the group), n_listings.

    ``listings`` has one row per property_id. Two are alike if their coordinates differ by 500 millionths of a
    degree, their areas by 1 m² and their prices by 10 % at most; what is alike through others belongs together
    too. Listings without usable coordinates or without a partner are left out.

    All listings of one small box are alike, so they are never compared with each other. Between boxes only the
    lowest and highest price of a place and area can matter, which keeps crowded places (a tower, or the
    centre of a district that stands for unknown addresses) cheap.
    """
    rows = settled(_measured(listings))
    boxes = settled(rows.groupBy(*BOX).agg(F.min("property_id").alias("first"), F.count(F.lit(1)).alias("n")))
    points = rows.groupBy(*BOX, "lat", "lon", "area").agg(F.min("price").alias("low"), F.max("price").alias("high"))
    roots = components(_meeting(points.join(boxes, BOX))).toDF("first", "home_id")
    homes = boxes.join(roots, "first", "left").withColumn("home_id", F.coalesce("home_id", "first"))
    sizes = homes.groupBy("home_id").agg(F.sum("n").alias("n_listings")).filter("n_listings > 1")
    return rows.join(homes.join(sizes, "home_id"), BOX).select("property_id", "home_id", "n_listings")
