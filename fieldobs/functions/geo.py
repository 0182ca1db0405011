"""Points and great-circle distances as built-in maths, so they stay in whole-stage code generation."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of

# Mean Earth radius in metres: the sphere every distance here is measured on.
EARTH_RADIUS_M = 6371008.8


def wrap_lng(lng: str | Column) -> Column:
    """Longitude moved into [-180, 180) by whole turns; values already in range are returned unchanged."""
    x = col_of(lng)
    return x - F.lit(360.0) * F.floor((x + F.lit(180.0)) / F.lit(360.0))


def point_valid(lat: str | Column, lng: str | Column) -> Column:
    """True when both coordinates are finite numbers and the latitude lies in [-90, 90]."""
    la, ln = col_of(lat), col_of(lng)
    finite_lng = ln.isNotNull() & ~F.isnan(ln) & (F.abs(ln) < F.lit(float("inf")))
    return F.coalesce(la.between(-90.0, 90.0) & ~F.isnan(la) & finite_lng, F.lit(False))


def geo_point(lat: str | Column, lng: str | Column) -> Column:
    """Longitude-first point ``struct<lng, lat>``, or NULL where the coordinates are unusable."""
    la, ln = col_of(lat), col_of(lng)
    return F.when(point_valid(la, ln), F.struct(wrap_lng(ln).alias("lng"), la.alias("lat")))


def haversine_m(lat: str | Column, lng: str | Column, lat0: float | Column, lng0: float | Column) -> Column:
    """Great-circle distance in metres between two points given in degrees (NULL if any input is NULL)."""
    la, ln = col_of(lat), col_of(lng)
    la0 = lat0 if isinstance(lat0, Column) else F.lit(float(lat0))
    ln0 = lng0 if isinstance(lng0, Column) else F.lit(float(lng0))
    dlat = F.radians(la - la0)
    dlng = F.radians(ln - ln0)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(la)) * F.cos(F.radians(la0)) * F.pow(F.sin(dlng / 2), 2)
    d = F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))
    # least() skips NULL, so a missing input must be caught before it reads as the antipode.
    return F.when(la.isNotNull() & ln.isNotNull() & la0.isNotNull() & ln0.isNotNull(), d)


def lat_margin_deg(radius_m: float) -> float:
    """Half-height in degrees of the latitude band that holds a circle, slightly padded."""
    return math.degrees(radius_m / EARTH_RADIUS_M) * (1 + 1e-9) + 1e-9


def lng_margin_deg(lat0: float, radius_m: float) -> float | None:
    """Half-width in degrees of the longitude band that holds a circle, or None when it spans every longitude."""
    dlat = lat_margin_deg(radius_m)
    if abs(lat0) + dlat >= 90.0:
        return None
    ratio = math.sin(radius_m / EARTH_RADIUS_M) / math.cos(math.radians(lat0))
    if ratio >= 1.0:
        return None
    d = math.degrees(math.asin(ratio)) * (1 + 1e-9) + 1e-9
    return None if d >= 180.0 else d


def normalize_lng(lng: float) -> float:
    return lng - 360.0 * math.floor((lng + 180.0) / 360.0)


def bounding_box(lat_col: str | Column, wlng_col: str | Column, lat0: float, lng0: float, radius_m: float) -> Column:
    """A cheap filter that keeps every point within ``radius_m`` of the centre, and few others.

    ``wlng_col`` must hold wrapped longitudes. The longitude test is dropped when the circle covers a pole and is
    split in two where it crosses the antimeridian. Plain range comparisons reach the Parquet scan as pushed
    filters when the columns are stored ones.
    """
    la, ln = col_of(lat_col), col_of(wlng_col)
    dlat = lat_margin_deg(radius_m)
    cond = (la >= F.lit(lat0 - dlat)) & (la <= F.lit(lat0 + dlat))
    dlng = lng_margin_deg(lat0, radius_m)
    if dlng is None:
        return cond
    c = normalize_lng(lng0)
    lo, hi = c - dlng, c + dlng
    if lo < -180.0:
        lng_cond = (ln >= F.lit(lo + 360.0)) | (ln <= F.lit(hi))
    elif hi >= 180.0:
        lng_cond = (ln >= F.lit(lo)) | (ln <= F.lit(hi - 360.0))
    else:
        lng_cond = (ln >= F.lit(lo)) & (ln <= F.lit(hi))
    return cond & lng_cond


def curve_key(lat: str | Column, lng: str | Column) -> Column:
    """Place of a point on a Z-shaped curve through a grid of 65,536 by 65,536 cells: near points mostly have near keys.

    ``lng`` is a wrapped longitude. The key is the bits of both cell numbers in turn; NULL without a point.
    """

    def spread(share: Column) -> Column:
        bits = F.least(F.floor(share * F.lit(1 << 16)), F.lit((1 << 16) - 1))
        for shift, mask in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
            bits = bits.bitwiseOR(F.shiftleft(bits, shift)).bitwiseAND(F.lit(mask))
        return bits

    x, y = spread((col_of(lng) + F.lit(180.0)) / F.lit(360.0)), spread((col_of(lat) + F.lit(90.0)) / F.lit(180.0))
    return x.bitwiseOR(F.shiftleft(y, 1))
