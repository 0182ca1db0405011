"""Reference SQL (DuckDB dialect) for the observation queries, used by the tests to check the Spark plans.

Each constant is one query over views named like the landed tables (``raw_observations``, ``map_centres``, ...)
and states what the matching query returns. The SQL is written independently of the Spark code: regular
expressions run on RE2, timestamps come from ``strptime`` and distances from the same haversine formula.
"""

from __future__ import annotations

# One white-space character (Python's str.isspace): ASCII controls, separators, next-line and Unicode spaces.
_WS = r"[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]"
# The place-name pattern with ASCII digits and Unicode white space.
_PAT = rf"^(.*),{_WS}*([+-]?[0-9]+\.[0-9]+),{_WS}*([+-]?[0-9]+\.[0-9]+)$"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


_NULLED = """
  SELECT NULLIF(speciesCode, '') AS speciesCode, NULLIF(comName, '') AS comName, NULLIF(sciName, '') AS sciName,
         NULLIF(locId, '') AS locId, NULLIF(locName, '') AS locName, NULLIF(obsDt, '') AS obsDt,
         NULLIF(howMany, '') AS howMany, NULLIF(lat, '') AS lat, NULLIF(lng, '') AS lng,
         NULLIF(obsValid, '') AS obsValid, NULLIF(obsReviewed, '') AS obsReviewed,
         NULLIF(locationPrivate, '') AS locationPrivate, NULLIF(subId, '') AS subId, source_file, loaded_at
  FROM raw_observations
"""

_BACKFILLED = f"""
  SELECT speciesCode, comName, sciName, locId,
         CASE WHEN act AND hit THEN {_strip(f"regexp_extract(locName, '{_PAT}', 1)")}
              WHEN act THEN {_strip("locName")} ELSE locName END AS locName,
         obsDt, howMany,
         CASE WHEN act AND hit AND TRY_CAST(regexp_extract(locName, '{_PAT}', 2) AS DOUBLE) <> 0
              THEN regexp_extract(locName, '{_PAT}', 2) ELSE lat END AS lat,
         CASE WHEN act AND hit AND TRY_CAST(regexp_extract(locName, '{_PAT}', 3) AS DOUBLE) <> 0
              THEN regexp_extract(locName, '{_PAT}', 3) ELSE lng END AS lng,
         obsValid, obsReviewed, locationPrivate, subId, source_file, loaded_at
  FROM (SELECT *, (lat IS NULL OR lng IS NULL) AND locName IS NOT NULL AS act,
               COALESCE(regexp_matches(locName, '{_PAT}'), false) AS hit
        FROM nulled) f
"""

_CONVERTED = f"""
  SELECT *,
    CASE WHEN regexp_full_match({_strip("obsDt")}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}})?)?')
         THEN try_strptime({_strip("obsDt")}, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d']) END AS v_obsDt,
    CASE WHEN regexp_full_match({_strip("howMany")}, '[+-]?[0-9]+') THEN TRY_CAST({_strip("howMany")} AS BIGINT) END AS v_howMany,
    CASE WHEN regexp_full_match({_strip("lat")}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST({_strip("lat")} AS DOUBLE) END AS v_lat,
    CASE WHEN regexp_full_match({_strip("lng")}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST({_strip("lng")} AS DOUBLE) END AS v_lng,
    CASE lower({_strip("obsValid")}) WHEN 'true' THEN true WHEN 'false' THEN false END AS v_obsValid,
    CASE lower({_strip("obsReviewed")}) WHEN 'true' THEN true WHEN 'false' THEN false END AS v_obsReviewed,
    CASE lower({_strip("locationPrivate")}) WHEN 'true' THEN true WHEN 'false' THEN false END AS v_locationPrivate
  FROM backfilled
"""

_FAILED = """
    CASE WHEN obsDt IS NOT NULL AND v_obsDt IS NULL THEN 'obsDt'
         WHEN howMany IS NOT NULL AND v_howMany IS NULL THEN 'howMany'
         WHEN lat IS NOT NULL AND v_lat IS NULL THEN 'lat'
         WHEN lng IS NOT NULL AND v_lng IS NULL THEN 'lng'
         WHEN obsValid IS NOT NULL AND v_obsValid IS NULL THEN 'obsValid'
         WHEN obsReviewed IS NOT NULL AND v_obsReviewed IS NULL THEN 'obsReviewed'
         WHEN locationPrivate IS NOT NULL AND v_locationPrivate IS NULL THEN 'locationPrivate' END
"""

_TYPED_BODY = f"""
  SELECT speciesCode, comName, sciName, locId, locName, v_obsDt AS obsDt, v_howMany AS howMany, v_lat AS lat,
         v_lng AS lng, v_obsValid AS obsValid, v_obsReviewed AS obsReviewed, v_locationPrivate AS locationPrivate,
         subId, source_file, loaded_at
  FROM converted WHERE ({_FAILED}) IS NULL
"""

# Common table expressions ending in ``typed`` (typed observations with landing columns) and ``mapped`` (plus
# the point: wrapped longitude first, NULL where coordinates are unusable).
_TYPED_CTES = f"""
WITH nulled AS ({_NULLED}),
backfilled AS ({_BACKFILLED}),
converted AS ({_CONVERTED}),
typed AS ({_TYPED_BODY}),
mapped AS (
  SELECT *, CASE WHEN lat BETWEEN -90 AND 90 AND lng IS NOT NULL AND NOT isnan(lng) AND NOT isinf(lng)
                 THEN {{'lng': lng - 360.0 * floor((lng + 180.0) / 360.0), 'lat': lat}} END AS geography
  FROM typed
)
"""

_REC = "speciesCode, comName, sciName, locId, locName, obsDt, howMany, lat, lng, obsValid, obsReviewed, locationPrivate, subId"


def _haversine(lat: str, lng: str, lat0: str, lng0: str) -> str:
    a = (
        f"pow(sin(radians({lat} - {lat0}) / 2), 2) + cos(radians({lat})) * cos(radians({lat0})) "
        f"* pow(sin(radians({lng} - {lng0}) / 2), 2)"
    )
    return f"(2 * 6371008.8 * asin(sqrt(least(1.0, {a}))))"


_NEAR = f"""
near AS (
  SELECT *, {_haversine("geography.lat", "geography.lng", "40.785091", "-73.968285")} AS distance_m
  FROM mapped WHERE geography IS NOT NULL
    AND {_haversine("geography.lat", "geography.lng", "40.785091", "-73.968285")} <= 10000
)
"""

CLEAN_OBSERVATIONS_SQL = _TYPED_CTES + f"SELECT {_REC} FROM typed"

CONFORM_SCHEMA_SQL = f"WITH nulled AS ({_NULLED}) SELECT {_REC} FROM nulled"

BACKFILL_COORDS_SQL = f"WITH nulled AS ({_NULLED}), backfilled AS ({_BACKFILLED}) SELECT {_REC} FROM backfilled"

MISSING_COORDS_SQL = f"""
SELECT source_file, count(*) AS rows,
       count(*) FILTER (WHERE coalesce(lat, '') = '' OR coalesce(lng, '') = '') AS missing,
       count(*) FILTER (WHERE (coalesce(lat, '') = '' OR coalesce(lng, '') = '')
                        AND coalesce(regexp_matches(locName, '{_PAT}'), false)) AS with_suffix
FROM raw_observations GROUP BY source_file
"""

PARSE_LOCATION_SQL = f"""
SELECT locName,
       CASE WHEN regexp_matches(locName, '{_PAT}') THEN {_strip(f"regexp_extract(locName, '{_PAT}', 1)")}
            ELSE {_strip("locName")} END AS location_name,
       CASE WHEN regexp_matches(locName, '{_PAT}') THEN CAST(regexp_extract(locName, '{_PAT}', 2) AS DOUBLE) END AS lat,
       CASE WHEN regexp_matches(locName, '{_PAT}') THEN CAST(regexp_extract(locName, '{_PAT}', 3) AS DOUBLE) END AS lng
FROM (SELECT DISTINCT locName FROM raw_observations WHERE locName IS NOT NULL) d
"""

GEO_POINT_SQL = _TYPED_CTES + "SELECT subId, speciesCode, lat, lng, geography FROM mapped"

GEO_WITHIN_DISTANCE_SQL = _TYPED_CTES + "," + _NEAR + "SELECT subId, speciesCode, locId, lat, lng, distance_m FROM near"

SPECIES_WITHIN_RADIUS_SQL = _TYPED_CTES + "," + _NEAR + """
SELECT speciesCode, count(*) AS rows, count(DISTINCT subId) AS checklists, sum(howMany) AS individuals,
       min(obsDt) AS first_seen, max(obsDt) AS last_seen, min(distance_m) AS nearest_m
FROM near GROUP BY speciesCode
"""

HOTSPOTS_NEAR_CENTRE_SQL = _TYPED_CTES + "," + _NEAR + """
SELECT locId, species, checklists, rows, nearest_m,
       CAST(row_number() OVER (ORDER BY species DESC, nearest_m ASC, locId ASC) AS INTEGER) AS rank
FROM (SELECT locId, count(DISTINCT speciesCode) AS species, count(DISTINCT subId) AS checklists,
             count(*) AS rows, min(distance_m) AS nearest_m FROM near GROUP BY locId) l
"""

RADIUS_SEARCH_ALL_CENTRES_SQL = _TYPED_CTES + f"""
SELECT c.centre_id, m.subId, m.speciesCode, m.locId, m.lat, m.lng,
       {_haversine("m.geography.lat", "m.geography.lng", "c.lat", "c.lng")} AS distance_m
FROM mapped m JOIN map_centres c
  ON m.geography IS NOT NULL
 AND {_haversine("m.geography.lat", "m.geography.lng", "c.lat", "c.lng")} <= c.radius_m
"""

LATEST_SIGHTING_PER_SPECIES_SQL = _TYPED_CTES + """
SELECT speciesCode, obsDt, locId, locName, lat, lng, howMany, subId FROM (
  SELECT *, row_number() OVER (PARTITION BY speciesCode
                               ORDER BY obsDt DESC, subId ASC, locId ASC, howMany ASC NULLS LAST,
                                        lat ASC NULLS LAST, lng ASC NULLS LAST, locName ASC NULLS LAST) AS rn
  FROM typed WHERE obsDt IS NOT NULL) t
WHERE rn = 1
"""

CHECKLIST_SUMMARY_SQL = _TYPED_CTES + f"""
SELECT subId, min(locId) AS locId, min(obsDt) AS obs_start, count(DISTINCT speciesCode) AS species,
       count(*) AS rows, sum(howMany) AS individuals, count(*) FILTER (WHERE howMany IS NULL) AS uncounted,
       coalesce(bool_or(obsReviewed), false) AS reviewed
FROM (SELECT DISTINCT {_REC} FROM typed) d GROUP BY subId
"""

LOCATION_SUMMARY_SQL = _TYPED_CTES + """
SELECT locId, count(*) AS rows, count(DISTINCT subId) AS checklists, count(DISTINCT speciesCode) AS species,
       min(obsDt) AS first_obs, max(obsDt) AS last_obs,
       avg(lat) FILTER (WHERE lat IS NOT NULL AND lng IS NOT NULL) AS lat,
       avg(lng) FILTER (WHERE lat IS NOT NULL AND lng IS NOT NULL) AS lng,
       coalesce(bool_or(locationPrivate), false) AS private
FROM typed GROUP BY locId
"""

DAILY_SPECIES_COUNTS_SQL = _TYPED_CTES + """
SELECT CAST(obsDt AS DATE) AS obs_date, speciesCode, count(*) AS rows, count(DISTINCT subId) AS checklists,
       count(DISTINCT locId) AS locations, sum(howMany) AS individuals
FROM typed WHERE obsDt IS NOT NULL GROUP BY 1, 2
"""

TOP_SPECIES_PER_LOCATION_SQL = _TYPED_CTES + """
SELECT locId, CAST(rank AS INTEGER) AS rank, speciesCode, checklists FROM (
  SELECT locId, speciesCode, checklists,
         row_number() OVER (PARTITION BY locId ORDER BY checklists DESC, speciesCode ASC) AS rank
  FROM (SELECT locId, speciesCode, count(DISTINCT subId) AS checklists FROM typed GROUP BY 1, 2) s) r
WHERE rank <= 5
"""

GRID_CELL_HEATMAP_SQL = _TYPED_CTES + """
SELECT CAST(floor(geography.lat * 100.0) AS INTEGER) AS cell_lat, CAST(floor(geography.lng * 100.0) AS INTEGER) AS cell_lng,
       count(*) AS rows, count(DISTINCT speciesCode) AS species, count(DISTINCT subId) AS checklists
FROM mapped WHERE geography IS NOT NULL GROUP BY 1, 2
"""

FIRST_SIGHTINGS_SQL = _TYPED_CTES + """
SELECT CAST(year AS INTEGER) AS year, speciesCode, obsDt AS first_obs, subId, locId FROM (
  SELECT year(obsDt) AS year, speciesCode, obsDt, subId, locId,
         row_number() OVER (PARTITION BY year(obsDt), speciesCode ORDER BY obsDt, subId, locId) AS rn
  FROM typed WHERE obsDt IS NOT NULL AND coalesce(obsValid, true)) t
WHERE rn = 1
"""

REJECTED_ROWS_REPORT_SQL = f"""
WITH nulled AS ({_NULLED}), backfilled AS ({_BACKFILLED}), converted AS ({_CONVERTED}),
fails AS (
  SELECT 'obsDt' AS failed_column, obsDt AS value, source_file FROM converted WHERE obsDt IS NOT NULL AND v_obsDt IS NULL
  UNION ALL SELECT 'howMany', howMany, source_file FROM converted WHERE howMany IS NOT NULL AND v_howMany IS NULL
  UNION ALL SELECT 'lat', lat, source_file FROM converted WHERE lat IS NOT NULL AND v_lat IS NULL
  UNION ALL SELECT 'lng', lng, source_file FROM converted WHERE lng IS NOT NULL AND v_lng IS NULL
  UNION ALL SELECT 'obsValid', obsValid, source_file FROM converted WHERE obsValid IS NOT NULL AND v_obsValid IS NULL
  UNION ALL SELECT 'obsReviewed', obsReviewed, source_file FROM converted WHERE obsReviewed IS NOT NULL AND v_obsReviewed IS NULL
  UNION ALL SELECT 'locationPrivate', locationPrivate, source_file FROM converted
            WHERE locationPrivate IS NOT NULL AND v_locationPrivate IS NULL
)
SELECT failed_column, value, count(*) AS rows, count(DISTINCT source_file) AS files FROM fails GROUP BY 1, 2
"""

BACKFILL_AUDIT_SQL = f"""
WITH nulled AS ({_NULLED})
SELECT outcome, count(*) AS rows, count(DISTINCT locId) AS locations FROM (
  SELECT locId,
         CASE WHEN lat IS NOT NULL AND lng IS NOT NULL THEN 'present'
              WHEN locName IS NULL THEN 'no_name'
              WHEN NOT regexp_matches(locName, '{_PAT}') THEN 'unmatched'
              WHEN (TRY_CAST(regexp_extract(locName, '{_PAT}', 2) AS DOUBLE) <> 0 OR lat IS NOT NULL)
               AND (TRY_CAST(regexp_extract(locName, '{_PAT}', 3) AS DOUBLE) <> 0 OR lng IS NOT NULL) THEN 'recovered'
              ELSE 'partial' END AS outcome
  FROM nulled) o
GROUP BY outcome
"""

SPECIES_NAME_CONFLICTS_SQL = """
SELECT speciesCode, count(DISTINCT comName) AS com_names, count(DISTINCT sciName) AS sci_names,
       count(*) FILTER (WHERE comName IS NULL OR sciName IS NULL) AS null_names, count(*) AS rows
FROM raw_observations GROUP BY speciesCode
HAVING count(DISTINCT comName) > 1 OR count(DISTINCT sciName) > 1
"""

LOAD_LAG_REPORT_SQL = _TYPED_CTES + """
SELECT source_file, band, count(*) AS rows, max(lag_days) AS max_lag_days FROM (
  SELECT source_file, lag_days,
         CASE WHEN lag_days < 0 THEN 'early' WHEN lag_days <= 2 THEN '0-2' WHEN lag_days <= 29 THEN '3-29'
              ELSE '30+' END AS band
  FROM (SELECT source_file,
               CAST(floor((epoch_us(loaded_at) - epoch_us(obsDt)) / 86400000000.0) AS BIGINT) AS lag_days
        FROM typed WHERE obsDt IS NOT NULL) l) b
GROUP BY 1, 2
"""

DUPLICATE_REPORT_SQL = f"""
SELECT source_file, sum(n) AS rows, count(*) AS distinct_records, sum(n) - count(*) AS repeats
FROM (SELECT source_file, {_REC}, count(*) AS n FROM raw_observations GROUP BY ALL) g
GROUP BY source_file
"""

OBSERVATION_DEDUP_SQL = _TYPED_CTES + f"""
SELECT {_REC}, count(*) AS copies, min(loaded_at) AS first_loaded_at FROM typed GROUP BY ALL
"""

SPECIES_EXTENT_SQL = _TYPED_CTES + """
SELECT speciesCode, count(*) AS points, min(geography.lat) AS min_lat, max(geography.lat) AS max_lat,
       min(geography.lng) AS min_lng, max(geography.lng) AS max_lng, count(DISTINCT locId) AS locations
FROM mapped WHERE geography IS NOT NULL GROUP BY speciesCode
"""

LOCATION_COORDINATE_FILL_SQL = _TYPED_CTES + """
, usual AS (
  SELECT locId, lat AS u_lat, lng AS u_lng FROM (
    SELECT locId, lat, lng, row_number() OVER (PARTITION BY locId ORDER BY count(*) DESC, lat, lng) AS rn
    FROM mapped WHERE geography IS NOT NULL GROUP BY locId, lat, lng) r
  WHERE rn = 1)
SELECT m.subId, m.speciesCode, m.locId, u.u_lat AS lat, u.u_lng AS lng
FROM mapped m JOIN usual u USING (locId) WHERE m.geography IS NULL
"""

TABLE_OF_TYPED_OBSERVATIONS_SQL = CLEAN_OBSERVATIONS_SQL

# Feed responses. A body counts when it is valid JSON whose top level is an array.
_IS_ARRAY = "(CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END)"
_N = f"(CASE WHEN {_IS_ARRAY} THEN json_array_length(body) END)"
_COUNTED = f"status_code = 200 AND {_IS_ARRAY}"
_FEED = "CASE WHEN notable THEN 'recent_notable_observations' ELSE 'recent_observations' END"


def _key_text(key: str) -> str:
    v = f"json_extract_string(elem, '$.{key}')"
    if key in ("obsValid", "obsReviewed", "locationPrivate"):
        return f"CASE {v} WHEN 'true' THEN 'True' WHEN 'false' THEN 'False' ELSE {v} END AS {key}"
    return f"{v} AS {key}"


_ELEMENTS = f"""
elements AS (
  SELECT response_id, notable, requested_at, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS pos,
         unnest(arr) AS elem
  FROM (SELECT *, CASE WHEN {_COUNTED} THEN json_extract(body, '$[*]') END AS arr FROM feed_responses) c
  WHERE arr IS NOT NULL
)
"""

_RECORD_TEXT = ", ".join(_key_text(k) for k in _REC.split(", "))

STATUS_GATE_SQL = "SELECT response_id, status_code, notable, coalesce(status_code = 200, false) AS served FROM feed_responses"

EMPTY_BATCH_GATE_SQL = f"""
SELECT response_id, notable, CAST({_N} AS INTEGER) AS n_records, coalesce({_N} > 0, false) AS publishes
FROM feed_responses WHERE status_code = 200
"""

FEED_ROUTE_SQL = f"SELECT response_id, {_FEED} AS feed, {_FEED} || '.csv' AS file_name FROM feed_responses"

JSON_RECORDS_SCAN_SQL = f"WITH {_ELEMENTS} SELECT response_id, pos, {_RECORD_TEXT} FROM elements"

RECORD_COUNT_SQL = f"""
SELECT f.feed, coalesce(c.responses, 0) AS responses, coalesce(c.records, 0) AS records
FROM (VALUES ('recent_observations'), ('recent_notable_observations')) f(feed)
LEFT JOIN (SELECT {_FEED} AS feed, count(*) AS responses, CAST(sum({_N}) AS BIGINT) AS records
           FROM feed_responses WHERE {_COUNTED} GROUP BY 1) c USING (feed)
"""

RESPONSE_AUDIT_SQL = f"""
SELECT notable, status_code, body_state, count(*) AS responses,
       CAST(sum(CASE WHEN body_state = 'records' THEN {_N} ELSE 0 END) AS BIGINT) AS records,
       min(requested_at) AS first_at, max(requested_at) AS last_at
FROM (SELECT *, CASE WHEN body IS NULL THEN 'null' WHEN body = '' THEN 'empty'
                     WHEN NOT {_IS_ARRAY} THEN 'bad'
                     WHEN {_N} = 0 THEN 'no_records' ELSE 'records' END AS body_state
      FROM feed_responses) s
GROUP BY 1, 2, 3
"""

NOTABLE_SPECIES_REPORT_SQL = f"""
WITH {_ELEMENTS}, recs AS (SELECT response_id, {_RECORD_TEXT} FROM elements WHERE notable)
SELECT speciesCode, count(*) AS reports, count(DISTINCT response_id) AS responses, count(DISTINCT locId) AS locations,
       max(CASE WHEN regexp_full_match(obsDt, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}})?')
                THEN try_strptime(obsDt, ['%Y-%m-%d %H:%M', '%Y-%m-%d']) END) AS last_obsDt
FROM recs GROUP BY speciesCode
"""

FIRST_RECORD_PROJECTION_SQL = f"""
WITH {_ELEMENTS},
keys AS (
  SELECT response_id, CAST(generate_subscripts(ks, 1) - 1 AS INTEGER) AS key_pos, unnest(ks) AS key
  FROM (SELECT response_id, CASE WHEN {_COUNTED} AND {_N} > 0 THEN json_keys(json_extract(body, '$[0]')) END AS ks
        FROM feed_responses) f
  WHERE ks IS NOT NULL
)
SELECT e.response_id, e.pos, k.key_pos, k.key,
       CASE WHEN k.key IN ('obsValid', 'obsReviewed', 'locationPrivate')
                 AND json_extract_string(e.elem, '$."' || k.key || '"') IN ('true', 'false')
            THEN CASE json_extract_string(e.elem, '$."' || k.key || '"') WHEN 'true' THEN 'True' ELSE 'False' END
            ELSE json_extract_string(e.elem, '$."' || k.key || '"') END AS value
FROM elements e JOIN keys k USING (response_id)
"""

UPLOAD_EVENT_PATH_SQL = "SELECT id, type, received_at, 'gs://' || data.bucket || '/' || data.name AS path FROM upload_events"

UPLOAD_EVENT_DEDUP_SQL = """
SELECT id, type, bucket, name, generation, first_received, deliveries FROM (
  SELECT id, type, data.bucket AS bucket, data.name AS name, data.generation AS generation,
         received_at AS first_received, count(*) OVER (PARTITION BY id) AS deliveries,
         row_number() OVER (PARTITION BY id ORDER BY received_at, type, data.bucket, data.name, data.generation) AS rn
  FROM upload_events) t
WHERE rn = 1
"""

# Snapshot lines. The header is line 1 without a leading byte-order mark or a trailing carriage return.
_HEADER = "regexp_replace(regexp_replace(line, '^\\x{FEFF}', ''), '\\r$', '')"

HEADER_DRIFT_REPORT_SQL = f"""
SELECT header, CAST(len(string_split(header, ',')) AS INTEGER) AS columns, count(*) AS files,
       header = '{",".join(_REC.split(", "))}' AS matches_record,
       array_to_string(list_filter({[c for c in _REC.split(", ")]}, lambda c: NOT list_contains(string_split(header, ','), c)), ',') AS missing
FROM (SELECT {_HEADER} AS header FROM snapshot_lines WHERE line_no = 1) h
GROUP BY header
"""

TEXT_SCAN_SKIP_HEADER_SQL = """
SELECT object_name, generation, line_no, value FROM (
  SELECT object_name, generation, line_no, regexp_replace(line, '\\r$', '') AS value FROM snapshot_lines WHERE line_no > 1) l
WHERE value <> ''
"""

SNAPSHOT_VERSION_HISTORY_SQL = """
WITH versions AS (
  SELECT object_name, generation, count(*) FILTER (WHERE line_no > 1) AS data_lines
  FROM snapshot_lines GROUP BY 1, 2
), ann AS (
  SELECT DISTINCT data.name AS object_name, data.generation AS gen FROM upload_events WHERE type = 'object.v1.finalized'
)
SELECT object_name, count(*) AS versions,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM ann a WHERE a.object_name = v.object_name
                                                      AND a.gen = CAST(v.generation AS VARCHAR))) AS announced,
       min(generation) AS first_generation, max(generation) AS last_generation,
       CAST(sum(data_lines) AS BIGINT) AS data_lines
FROM versions v GROUP BY object_name
"""

LOCATION_COORDINATE_CONFLICTS_SQL = _TYPED_CTES + f"""
, pts AS (SELECT locId, geography.lat AS plat, geography.lng AS plng, count(*) AS n
          FROM mapped WHERE geography IS NOT NULL GROUP BY 1, 2, 3),
spread AS (SELECT a.locId, max({_haversine("a.plat", "a.plng", "b.plat", "b.plng")}) AS max_spread_m
           FROM pts a JOIN pts b USING (locId) GROUP BY a.locId)
SELECT p.locId, count(*) AS points, s.max_spread_m, sum(p.n) AS rows
FROM pts p JOIN spread s USING (locId) WHERE s.max_spread_m > 1000 GROUP BY p.locId, s.max_spread_m
"""

OBSERVATION_UPSERT_SQL = _TYPED_CTES + f"""
SELECT {_REC}, loaded_at AS updated_at, versions FROM (
  SELECT *, count(*) OVER (PARTITION BY subId, speciesCode) AS versions,
         row_number() OVER (PARTITION BY subId, speciesCode ORDER BY loaded_at DESC,
           speciesCode DESC NULLS LAST, comName DESC NULLS LAST, sciName DESC NULLS LAST, locId DESC NULLS LAST,
           locName DESC NULLS LAST, obsDt DESC NULLS LAST, howMany DESC NULLS LAST, lat DESC NULLS LAST,
           lng DESC NULLS LAST, obsValid DESC NULLS LAST, obsReviewed DESC NULLS LAST,
           locationPrivate DESC NULLS LAST, subId DESC NULLS LAST) AS rn
  FROM typed) t
WHERE rn = 1
"""

GEO_UPDATE_ALL_SQL = _TYPED_CTES + f"SELECT {_REC}, geography FROM mapped"

RADIUS_MAP_JOB_SQL = _TYPED_CTES + "," + _NEAR + f"SELECT {_REC}, geography, distance_m FROM near"

TABLE_APPEND_SQL = _TYPED_CTES + f"""
SELECT {_REC} FROM typed WHERE loaded_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
UNION ALL SELECT {_REC} FROM typed WHERE loaded_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
UNION ALL SELECT {_REC} FROM typed WHERE loaded_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
"""

TABLE_OVERWRITE_SQL = _TYPED_CTES + f"SELECT {_REC} FROM typed WHERE loaded_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00'"

MAP_TABLE_INCREMENTAL_SQL = _TYPED_CTES + f"SELECT {_REC}, geography, loaded_at FROM mapped"

STREAM_RADIUS_FEED_SQL = _TYPED_CTES + "," + _NEAR + "SELECT subId, speciesCode, locId, lat, lng, distance_m, loaded_at FROM near"

EXTRACT_FAILURES_SQL = f"""
SELECT response_id, {_FEED} AS feed, status_code,
       CASE WHEN body IS NULL THEN 'null' WHEN body = '' THEN 'empty' WHEN NOT {_IS_ARRAY} THEN 'bad'
            WHEN {_N} = 0 THEN 'no_records' ELSE 'records' END AS body_state
FROM feed_responses WHERE NOT (coalesce(status_code = 200, false) AND {_IS_ARRAY})
"""

CAST_TYPED_SQL = f"""
WITH nulled AS ({_NULLED}),
converted AS ({_CONVERTED.replace("FROM backfilled", "FROM nulled")}),
flagged AS (
  SELECT *, list_filter([
      CASE WHEN obsDt IS NOT NULL AND v_obsDt IS NULL THEN 'obsDt' END,
      CASE WHEN howMany IS NOT NULL AND v_howMany IS NULL THEN 'howMany' END,
      CASE WHEN lat IS NOT NULL AND v_lat IS NULL THEN 'lat' END,
      CASE WHEN lng IS NOT NULL AND v_lng IS NULL THEN 'lng' END,
      CASE WHEN obsValid IS NOT NULL AND v_obsValid IS NULL THEN 'obsValid' END,
      CASE WHEN obsReviewed IS NOT NULL AND v_obsReviewed IS NULL THEN 'obsReviewed' END,
      CASE WHEN locationPrivate IS NOT NULL AND v_locationPrivate IS NULL THEN 'locationPrivate' END],
    lambda x: x IS NOT NULL) AS fails
  FROM converted
)
SELECT speciesCode, comName, sciName, locId, locName, v_obsDt AS obsDt, v_howMany AS howMany, v_lat AS lat,
       v_lng AS lng, v_obsValid AS obsValid, v_obsReviewed AS obsReviewed, v_locationPrivate AS locationPrivate,
       subId, CAST(NULL AS VARCHAR) AS failed_column, CAST(NULL AS VARCHAR) AS value
FROM flagged WHERE len(fails) = 0
UNION ALL
SELECT NULL, NULL, NULL, NULL, NULL, CAST(NULL AS TIMESTAMP), CAST(NULL AS BIGINT), CAST(NULL AS DOUBLE),
       CAST(NULL AS DOUBLE), CAST(NULL AS BOOLEAN), CAST(NULL AS BOOLEAN), CAST(NULL AS BOOLEAN), NULL, fc,
       CASE fc WHEN 'obsDt' THEN obsDt WHEN 'howMany' THEN howMany WHEN 'lat' THEN lat WHEN 'lng' THEN lng
               WHEN 'obsValid' THEN obsValid WHEN 'obsReviewed' THEN obsReviewed ELSE locationPrivate END
FROM (SELECT *, unnest(fails) AS fc FROM flagged WHERE len(fails) > 0) e
"""

ROW_MAP_SQL = f"WITH nulled AS ({_NULLED}), backfilled AS ({_BACKFILLED}) SELECT {_REC}, source_file, loaded_at FROM backfilled"

CSV_EXPORT_QUOTED_SQL = BACKFILL_COORDS_SQL


def _csv_field(x: str) -> str:
    return (
        f"CASE WHEN {x} IS NULL THEN '' WHEN regexp_matches({x}, '[,\"\\r\\n]') "
        f"THEN '\"' || replace({x}, '\"', '\"\"') || '\"' ELSE {x} END"
    )


_LINE = "concat_ws(',', " + ", ".join(_csv_field(c) for c in _REC.split(", ")) + ")"

TEXT_SINK_SQL = f"WITH nulled AS ({_NULLED}), backfilled AS ({_BACKFILLED}) SELECT {_LINE} AS line FROM backfilled"

CSV_COMBINE_SQL = f"""
WITH nulled AS ({_NULLED}), backfilled AS ({_BACKFILLED})
SELECT source_file, count(*) AS n_rows,
       '{",".join(_REC.split(", "))}' || chr(13) || chr(10) || string_agg(line, chr(13) || chr(10) ORDER BY line) AS csv
FROM (SELECT source_file, {_LINE} AS line FROM backfilled) l
GROUP BY source_file
"""

REJECTS_BY_FILE_DAY_SQL = f"""
WITH nulled AS ({_NULLED}), backfilled AS ({_BACKFILLED}), converted AS ({_CONVERTED}),
failed AS (SELECT *, {_FAILED} AS failed_column FROM converted)
SELECT source_file, CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS load_date, failed_column, count(*) AS rows,
       count(DISTINCT CASE failed_column WHEN 'obsDt' THEN obsDt WHEN 'howMany' THEN howMany WHEN 'lat' THEN lat
                      WHEN 'lng' THEN lng WHEN 'obsValid' THEN obsValid WHEN 'obsReviewed' THEN obsReviewed
                      ELSE locationPrivate END) AS "values"
FROM failed WHERE failed_column IS NOT NULL GROUP BY 1, 2, 3
"""

FEED_GAP_REPORT_SQL = """
WITH calls AS (
    SELECT notable, coalesce(req_lat, 40.939999) AS req_lat, coalesce(req_lng, -73.826111) AS req_lng, requested_at,
           coalesce(status_code = 200 AND json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY', false) AS served
    FROM feed_responses
), served AS (
    SELECT notable, req_lat, req_lng, requested_at AS gap_end,
           lag(requested_at) OVER (PARTITION BY notable, req_lat, req_lng ORDER BY requested_at) AS gap_start
    FROM calls WHERE served
), gaps AS (
    SELECT *, CAST(floor((epoch_us(gap_end) - epoch_us(gap_start)) / (3 * 86400000000.0) + 0.5) AS BIGINT) - 1 AS missed_runs FROM served
)
SELECT g.notable, g.req_lat, g.req_lng, g.gap_start, g.gap_end, g.missed_runs,
       (SELECT count(*) FROM calls c
        WHERE NOT c.served AND c.notable IS NOT DISTINCT FROM g.notable AND c.req_lat = g.req_lat AND c.req_lng = g.req_lng
          AND c.requested_at > g.gap_start AND c.requested_at < g.gap_end) AS failed_calls
FROM gaps g WHERE g.missed_runs >= 1
"""
