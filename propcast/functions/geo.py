"""Distances on the WGS-84 ellipsoid, as Spark expressions.

``geodesic_km`` solves the inverse geodesic problem with Vincenty's
iteration (T. Vincenty, Survey Review 23(176), 1975) for a fixed number of
steps, vectorized over Arrow batches.

``surface_point`` and ``arc_km`` give distances of up to ``ARC_MOST_KM`` from the
straight line between two points, in plain arithmetic for each pair. They are
accurate to 1e-9 relative within 5 km and 1e-7 within 50 km, at any latitude.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from .text import col

# WGS-84 ellipsoid.
WGS84_A_M = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B_M = (1 - WGS84_F) * WGS84_A_M
WGS84_E2 = WGS84_F * (2 - WGS84_F)

# City centre of Ho Chi Minh City used for the centre distance (lat, lon).
CITY_CENTER = (10.77653, 106.700981)

VINCENTY_STEPS = 5
EARTH_KM = 6371.0  # mean radius
ARC_MOST_KM = 50.0


def valid_point(lat: str | Column, lon: str | Column) -> Column:
    """Both coordinates present, not NaN, latitude within [-90, 90]."""
    lat, lon = col(lat), col(lon)
    return (
        lat.isNotNull()
        & lon.isNotNull()
        & ~F.isnan(lat)
        & ~F.isnan(lon)
        & (lat >= -90.0)
        & (lat <= 90.0)
    )


def surface_point(lat: str | Column, lon: str | Column) -> tuple[Column, Column, Column]:
    """A point's place in km from the centre of the earth, along three fixed axes."""
    phi, lam = F.radians(col(lat)), F.radians(col(lon))
    normal = WGS84_A_M / 1000.0 / F.sqrt(1.0 - WGS84_E2 * F.sin(phi) * F.sin(phi))
    return normal * F.cos(phi) * F.cos(lam), normal * F.cos(phi) * F.sin(lam), normal * (1.0 - WGS84_E2) * F.sin(phi)


def arc_km(chord_km: Column) -> Column:
    """Geodesic distance of two points from their straight distance; within 1e-7 of itself up to ARC_MOST_KM."""
    return chord_km * (1.0 + chord_km * chord_km / (24.0 * EARTH_KM**2))


def _vincenty_factory(a_m: float, b_m: float, f: float, steps: int):
    """Vincenty's inverse solution on numpy arrays of degrees, in km.

    The iteration on the auxiliary longitude runs a fixed number of steps; it
    contracts by about the flattening per step, so five steps reach 1e-12
    relative for any pair that is not nearly antipodal (where the method does
    not converge). Identical points give 0. The function is built here, with
    its constants bound, so Spark ships it to Python workers by value.
    """

    def vincenty(lat1, lon1, lat2, lon2):
        u1 = np.arctan((1 - f) * np.tan(np.radians(lat1)))
        u2 = np.arctan((1 - f) * np.tan(np.radians(lat2)))
        s1, c1, s2, c2 = np.sin(u1), np.cos(u1), np.sin(u2), np.cos(u2)
        big_l = np.radians(np.asarray(lon2, dtype=float) - np.asarray(lon1, dtype=float))

        def sphere_terms(lam):
            sl, cl = np.sin(lam), np.cos(lam)
            ss = np.sqrt((c2 * sl) ** 2 + (c1 * s2 - s1 * c2 * cl) ** 2)
            cs = s1 * s2 + c1 * c2 * cl
            sig = np.arctan2(ss, cs)
            with np.errstate(divide="ignore", invalid="ignore"):
                sa = np.where(ss != 0.0, c1 * c2 * sl / ss, 0.0)
                c2a = 1.0 - sa * sa
                c2m = np.where(c2a != 0.0, cs - 2.0 * s1 * s2 / c2a, 0.0)
            return ss, cs, sig, sa, c2a, c2m

        lam = big_l
        for _ in range(steps):
            ss, cs, sig, sa, c2a, c2m = sphere_terms(lam)
            big_c = f / 16.0 * c2a * (4.0 + f * (4.0 - 3.0 * c2a))
            lam = big_l + (1.0 - big_c) * f * sa * (
                sig + big_c * ss * (c2m + big_c * cs * (-1.0 + 2.0 * c2m * c2m))
            )
        ss, cs, sig, _, c2a, c2m = sphere_terms(lam)
        u_sq = c2a * (a_m**2 - b_m**2) / b_m**2
        big_a = 1.0 + u_sq / 16384.0 * (4096.0 + u_sq * (-768.0 + u_sq * (320.0 - 175.0 * u_sq)))
        big_b = u_sq / 1024.0 * (256.0 + u_sq * (-128.0 + u_sq * (74.0 - 47.0 * u_sq)))
        delta_sigma = big_b * ss * (
            c2m
            + big_b / 4.0 * (
                cs * (-1.0 + 2.0 * c2m * c2m)
                - big_b / 6.0 * c2m * (-3.0 + 4.0 * ss * ss) * (-3.0 + 4.0 * c2m * c2m)
            )
        )
        return b_m * big_a * (sig - delta_sigma) / 1000.0

    def on_batches(lat1: pd.Series, lon1: pd.Series, lat2: pd.Series, lon2: pd.Series) -> pd.Series:
        return pd.Series(vincenty(lat1.to_numpy(), lon1.to_numpy(), lat2.to_numpy(), lon2.to_numpy()))

    return vincenty, on_batches


vincenty_km, _vincenty_batches = _vincenty_factory(WGS84_A_M, WGS84_B_M, WGS84_F, VINCENTY_STEPS)
_vincenty_udf = F.pandas_udf(_vincenty_batches, DoubleType())


def geodesic_km(
    lat1: str | Column,
    lon1: str | Column,
    lat2: str | Column,
    lon2: str | Column,
) -> Column:
    """Geodesic distance in km between two points; NULL when either point
    is not valid (see ``valid_point``).

    The iteration has no closed form, and as a Spark lambda it runs
    interpreted with its shared terms recomputed many times over, so it runs
    as an Arrow-batched pandas UDF over numpy arrays instead.
    """
    lat1, lon1, lat2, lon2 = col(lat1), col(lon1), col(lat2), col(lon2)
    return F.when(
        valid_point(lat1, lon1) & valid_point(lat2, lon2),
        _vincenty_udf(lat1.cast("double"), lon1.cast("double"), lat2.cast("double"), lon2.cast("double")),
    )


def with_geodesic_km(
    df: DataFrame,
    lat1: str | Column,
    lon1: str | Column,
    lat2: str | Column,
    lon2: str | Column,
    out: str,
) -> DataFrame:
    """Add column ``out``: geodesic distance in km between two points."""
    return df.withColumn(out, geodesic_km(lat1, lon1, lat2, lon2))


def distance_to_center(
    df: DataFrame,
    lat: str = "latitude",
    lon: str = "longitude",
    out: str = "distance_to_center",
    center: tuple[float, float] = CITY_CENTER,
) -> DataFrame:
    """Add the geodesic distance in km from each row's point to ``center``."""
    return with_geodesic_km(df, lat, lon, F.lit(center[0]), F.lit(center[1]), out)
