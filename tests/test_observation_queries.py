"""Observation queries checked row for row against reference SQL run by DuckDB on the same tables.

Each pair runs on the mid-size tables and on the small copy with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from fieldobs.plans import observations as O
from fieldobs.plans import reference_sql as S
from fieldobs.plans import reports as R
from fieldobs.testing import assert_same_rows

PAIRS = [
    (O.clean_observations, S.CLEAN_OBSERVATIONS_SQL),
    (O.conform_schema, S.CONFORM_SCHEMA_SQL),
    (O.backfill_coords, S.BACKFILL_COORDS_SQL),
    (O.missing_coords, S.MISSING_COORDS_SQL),
    (O.parse_location, S.PARSE_LOCATION_SQL),
    (O.geo_point, S.GEO_POINT_SQL),
    (O.geo_within_distance, S.GEO_WITHIN_DISTANCE_SQL),
    (O.radius_search_all_centres, S.RADIUS_SEARCH_ALL_CENTRES_SQL),
    (O.backfill_audit, S.BACKFILL_AUDIT_SQL),
    (O.rejected_rows_report, S.REJECTED_ROWS_REPORT_SQL),
    (R.species_within_radius, S.SPECIES_WITHIN_RADIUS_SQL),
    (R.hotspots_near_centre, S.HOTSPOTS_NEAR_CENTRE_SQL),
    (R.latest_sighting_per_species, S.LATEST_SIGHTING_PER_SPECIES_SQL),
    (R.checklist_summary, S.CHECKLIST_SUMMARY_SQL),
    (R.location_summary, S.LOCATION_SUMMARY_SQL),
    (R.daily_species_counts, S.DAILY_SPECIES_COUNTS_SQL),
    (R.top_species_per_location, S.TOP_SPECIES_PER_LOCATION_SQL),
    (R.grid_cell_heatmap, S.GRID_CELL_HEATMAP_SQL),
    (R.first_sightings, S.FIRST_SIGHTINGS_SQL),
    (R.species_name_conflicts, S.SPECIES_NAME_CONFLICTS_SQL),
    (R.load_lag_report, S.LOAD_LAG_REPORT_SQL),
    (R.duplicate_report, S.DUPLICATE_REPORT_SQL),
    (R.species_extent, S.SPECIES_EXTENT_SQL),
    (R.location_coordinate_fill, S.LOCATION_COORDINATE_FILL_SQL),
    (O.cast_typed, S.CAST_TYPED_SQL),
    (O.row_map, S.ROW_MAP_SQL),
    (O.rejects_by_file_day, S.REJECTS_BY_FILE_DAY_SQL),
]


@pytest.mark.parametrize("fn,sql", PAIRS, ids=[f.__name__ for f, _ in PAIRS])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_reference(spark, data_root, folder, fn, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(fn(spark, data_dir), sql, data_dir)
