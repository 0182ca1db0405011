"""Place names that carry coordinates, and the backfill of missing coordinates from them.

An observer may type a place as ``"North Pond, 40.78, -73.96"``. When a record lacks a coordinate, the name is
split into the place and its trailing latitude and longitude, which then fill the record.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import WS, col_of, strip_ws

# Trailing ", <lat>, <lng>" of a place name: the name is greedy, so the last two numbers win; each number needs a
# decimal point and ASCII digits; matching happens before any trimming.
LOCATION_PATTERN = r"^(.*),\s*([+-]?\d+\.\d+),\s*([+-]?\d+\.\d+)$"

# The same pattern for Java's regex engine: only "\n" ends a line for "." and "$" (as in Python), digits are
# ASCII and "\s" is Unicode white space.
_JAVA_PATTERN = "(?d)" + LOCATION_PATTERN.replace(r"\d", "[0-9]").replace(r"\s", WS)


def location_matches(name: str | Column) -> Column:
    """True when the place name ends in a latitude and longitude; NULL for a NULL name."""
    return col_of(name).rlike(_JAVA_PATTERN)


def location_groups(name: str | Column) -> tuple[Column, Column, Column]:
    """Name, latitude text and longitude text of a matching place name ('' where it does not match)."""
    n = col_of(name)
    return tuple(F.regexp_extract(n, _JAVA_PATTERN, i) for i in (1, 2, 3))


def parse_location(name: str | Column) -> Column:
    """Split a place name into ``struct<location_name, lat double, lng double>``.

    On a match the name is group 1 stripped of white space and the numbers are taken as they are, zero included.
    Without a match the name is the stripped text and both numbers are NULL.
    """
    n = col_of(name)
    g1, g2, g3 = location_groups(n)
    m = location_matches(n)
    return F.struct(
        F.when(m, strip_ws(g1)).otherwise(strip_ws(n)).alias("location_name"),
        F.when(m, g2.try_cast("double")).alias("lat"),
        F.when(m, g3.try_cast("double")).alias("lng"),
    )


def backfill_stages(loc_name: str | Column, lat: str | Column, lng: str | Column) -> list[dict[str, Column]]:
    """Coordinate recovery for one record as three projections to apply in turn.

    Inputs follow the null rule already (empty text is NULL). Only when a coordinate is missing and the name is
    present does anything change: a matching name gives up its suffix and both coordinates are taken from it as
    the matched text, except that a number equal to zero keeps the old value; a name that does not match is
    stripped and the coordinates stay. The first projections match the name once into helper columns
    (``_bf_*``); the last writes ``locName``, ``lat`` and ``lng`` from them, so the pattern is not evaluated
    again for each output and the outputs all see the name as it was before it lost its suffix.
    """
    n, la, ln = col_of(loc_name), col_of(lat), col_of(lng)
    g1, g2, g3 = location_groups(n)
    active_expr = (la.isNull() | ln.isNull()) & n.isNotNull()
    first = {
        "_bf_active": active_expr,
        # CASE WHEN is lazy: the pattern only runs on rows that miss a coordinate.
        "_bf_hit": F.when(active_expr, location_matches(n)).otherwise(F.lit(False)),
    }
    hit, active = F.col("_bf_hit"), F.col("_bf_active")
    groups = {"_bf_name": F.when(hit, g1), "_bf_lat": F.when(hit, g2), "_bf_lng": F.when(hit, g3)}

    def take(group: Column, old: Column) -> Column:
        nonzero = group.try_cast("double") != F.lit(0.0)
        return F.when(hit & nonzero, group).otherwise(old)

    second = {
        "locName": F.when(hit, strip_ws(F.col("_bf_name"))).when(active, strip_ws(n)).otherwise(n),
        "lat": take(F.col("_bf_lat"), la),
        "lng": take(F.col("_bf_lng"), ln),
    }
    return [first, groups, second]


def backfill_columns(loc_name: str | Column, lat: str | Column, lng: str | Column) -> dict[str, Column]:
    """Coordinate recovery as three self-contained text expressions (for use inside other transforms)."""
    n, la, ln = col_of(loc_name), col_of(lat), col_of(lng)
    g1, g2, g3 = location_groups(n)
    active = (la.isNull() | ln.isNull()) & n.isNotNull()
    hit = active & location_matches(n)

    def take(group: Column, old: Column) -> Column:
        nonzero = group.try_cast("double") != F.lit(0.0)
        return F.when(hit & nonzero, group).otherwise(old)

    return {
        "locName": F.when(hit, strip_ws(g1)).when(active, strip_ws(n)).otherwise(n),
        "lat": take(g2, la),
        "lng": take(g3, ln),
    }


def backfill_outcome(loc_name: str | Column, lat: str | Column, lng: str | Column) -> Column:
    """How the recovery treats a record: present, recovered, partial, unmatched or no_name.

    ``lat`` and ``lng`` are the values before the backfill, after the null rule.
    """
    n, la, ln = col_of(loc_name), col_of(lat), col_of(lng)
    after = backfill_columns(n, la, ln)
    return (
        F.when(la.isNotNull() & ln.isNotNull(), F.lit("present"))
        .when(n.isNull(), F.lit("no_name"))
        .when(~location_matches(n), F.lit("unmatched"))
        .when(after["lat"].isNotNull() & after["lng"].isNotNull(), F.lit("recovered"))
        .otherwise(F.lit("partial"))
    )
