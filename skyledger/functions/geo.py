"""Coordinate checks and spherical geometry as Spark column expressions.

Points are turned into unit vectors on the sphere.  The straight-line (chord)
distance between two unit vectors ranks pairs exactly as the great-circle
distance does, with no special case at the poles or across longitude 180,
and converts to it with ``2 * R * asin(chord / 2)``.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from skyledger import EARTH_RADIUS_KM


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def valid_coordinates(lat="lat", lon="lon") -> Column:
    """A usable report: both coordinates present, not NaN, |lat|<=90, |lon|<=180."""
    la, lo = _c(lat), _c(lon)
    return (la.isNotNull() & lo.isNotNull() & ~F.isnan(la) & ~F.isnan(lo)
            & (F.abs(la) <= 90.0) & (F.abs(lo) <= 180.0))


def coordinate_problem(lat="lat", lon="lon") -> Column:
    """Name the first coordinate problem of a report, or null when usable."""
    la, lo = _c(lat), _c(lon)
    return (F.when(la.isNull() | lo.isNull(), F.lit("missing_coordinate"))
            .when(F.isnan(la) | F.isnan(lo), F.lit("nan_coordinate"))
            .when((F.abs(la) > 90.0) | (F.abs(lo) > 180.0), F.lit("out_of_range")))


def unit_vector(lat="lat", lon="lon") -> tuple[Column, Column, Column]:
    """(x, y, z) of the point on the unit sphere."""
    phi, lam = F.radians(_c(lat)), F.radians(_c(lon))
    cphi = F.cos(phi)
    return cphi * F.cos(lam), cphi * F.sin(lam), F.sin(phi)


def chord_to_km(chord: Column) -> Column:
    """Great-circle distance in km for a chord length on the unit sphere."""
    # least() skips nulls, so a missing chord is handled before it.
    return F.when(chord.isNotNull(), F.lit(2.0 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), chord / 2.0)))


def great_circle_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in km on a sphere of radius 6371 km."""
    x1, y1, z1 = unit_vector(lat1, lon1)
    x2, y2, z2 = unit_vector(lat2, lon2)
    chord = F.sqrt((x1 - x2) ** 2 + (y1 - y2) ** 2 + (z1 - z2) ** 2)
    return chord_to_km(chord)
