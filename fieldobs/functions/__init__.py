"""Column expressions: the building blocks every job composes."""

from .casts import cast_strict
from .csvtext import format_line, parse_fields
from .geo import EARTH_RADIUS_M, bounding_box, geo_point, haversine_m, point_valid, wrap_lng
from .location import LOCATION_PATTERN, backfill_columns, backfill_outcome, location_matches, parse_location
from .text import null_if_empty, strip_bom_cr, strip_ws

__all__ = [
    "EARTH_RADIUS_M",
    "LOCATION_PATTERN",
    "backfill_columns",
    "backfill_outcome",
    "bounding_box",
    "cast_strict",
    "format_line",
    "geo_point",
    "haversine_m",
    "location_matches",
    "null_if_empty",
    "parse_fields",
    "parse_location",
    "point_valid",
    "strip_bom_cr",
    "strip_ws",
    "wrap_lng",
]
