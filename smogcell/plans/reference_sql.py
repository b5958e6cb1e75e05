"""Reference SQL (DuckDB dialect) stating what the named queries return.

Each constant is a self-contained query over the landed feed tables, registered
as views under their table names. Tests run them in DuckDB and compare with the
Spark results. Doubles are rounded through their shortest decimal text, half
up, exactly as Spark's ``round`` does, and negative zero never appears.
"""

from __future__ import annotations


def _round(expr: str, digits: int) -> str:
    """Half-up rounding of a double on its shortest decimal text."""
    return f"CAST(CAST(round(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38,20)), {digits}) AS VARCHAR) AS DOUBLE)"


def _cell(lat: str, lon: str) -> str:
    return f"concat_ws('_', CAST({_round(lat, 2)} AS VARCHAR), CAST({_round(lon, 2)} AS VARCHAR))"


_STRICT_UTC = (
    "CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z') "
    "THEN try_strptime({t}, '%Y-%m-%dT%H:%M:%SZ') END"
)


def _strict_utc(text: str) -> str:
    return _STRICT_UTC.format(t=text)


def _iso_utc(text: str) -> str:
    return f"timezone('UTC', try_cast({text} AS TIMESTAMPTZ))"


def _run_time(run_ts: str) -> str:
    return f"try_strptime({run_ts}, '%Y%m%dT%H%M%S')"


# PM2.5 to AQI bands, written out as stated: upper bounds inclusive, 300 above.
_AQI = """CASE
  WHEN {v} <= 12.0e0 THEN {v} * (50e0 / 12e0)
  WHEN {v} <= 35.4e0 THEN 50e0 + ({v} - 12.0e0) * (50e0 / 23.4e0)
  WHEN {v} <= 55.4e0 THEN 100e0 + ({v} - 35.4e0) * (50e0 / 20e0)
  WHEN {v} <= 150.4e0 THEN 150e0 + ({v} - 55.4e0) * (50e0 / 95e0)
  WHEN {v} <= 250.4e0 THEN 200e0 + ({v} - 150.4e0)
  WHEN {v} IS NOT NULL THEN 300e0
END"""


def _aqi(value: str) -> str:
    return _round(_AQI.format(v=f"({value})"), 1)


def _congestion(speed: str, free_flow: str) -> str:
    ratio = f"CAST({speed} AS DOUBLE) / nullif(CAST({free_flow} AS DOUBLE), 0)"
    return f"greatest(0.0e0, coalesce({_round(f'1.0e0 - {ratio}', 4)}, 0.0e0))"


def _rush(hour: str) -> str:
    return f"coalesce({hour} BETWEEN 7 AND 9 OR {hour} BETWEEN 17 AND 19, false)"


# Air records flattened, parsed, validated and keyed (before deduplication).
VALID_AIR_CTE = f"""
air_flat AS (
  SELECT run_ts, CAST(location_id AS VARCHAR) AS location_id, location_name, city, parameter, value, unit,
         "date".utc AS utc_text, coordinates.latitude AS lat, coordinates.longitude AS lon
  FROM air_records
),
air_parsed AS (
  SELECT * EXCLUDE (utc_text), {_strict_utc('utc_text')} AS measured_at_utc FROM air_flat
),
air_valid AS (
  SELECT * FROM air_parsed
  WHERE value IS NOT NULL AND NOT isnan(value) AND measured_at_utc IS NOT NULL
    AND location_id IS NOT NULL AND value BETWEEN 0 AND 1000
),
air_keyed AS (
  SELECT *, {_aqi('value')} AS aqi, {_cell('lat', 'lon')} AS station_id,
         CAST(hour(measured_at_utc) AS INTEGER) AS hour, CAST(measured_at_utc AS DATE) AS date_key
  FROM air_valid
)"""

_AIR_ORDER = """measured_at_utc DESC NULLS LAST, value DESC NULLS LAST, lat DESC NULLS LAST, lon DESC NULLS LAST,
  parameter ASC NULLS LAST, unit ASC NULLS LAST, location_name ASC NULLS LAST, city ASC NULLS LAST"""

SILVER_AIR_CTE = f"""{VALID_AIR_CTE},
silver_air AS (
  SELECT location_id, location_name, city, parameter, value, unit, measured_at_utc, lat, lon, aqi,
         station_id, hour, date_key
  FROM air_keyed
  QUALIFY row_number() OVER (PARTITION BY location_id, date_key, hour ORDER BY {_AIR_ORDER}) = 1
)"""

# Traffic segments with the declared types.
TRAFFIC_SEG_CTE = f"""
traffic_seg AS (
  SELECT run_ts, s.station_id AS station_id, s.sample_lat AS sample_lat, s.sample_lon AS sample_lon,
         CAST(s."hour" AS INTEGER) AS hour, s.captured_at AS captured_text,
         CAST(s.currentSpeed AS DOUBLE) AS currentSpeed, CAST(s.freeFlowSpeed AS DOUBLE) AS freeFlowSpeed,
         CAST(s.currentTravelTime AS DOUBLE) AS currentTravelTime,
         CAST(s.freeFlowTravelTime AS DOUBLE) AS freeFlowTravelTime, s.confidence AS confidence,
         CAST(s.roadClosure AS VARCHAR) AS roadClosure
  FROM traffic_runs, unnest(segments) AS u(s)
)"""

# Traffic segments parsed, validated and indexed.
VALID_TRAFFIC_CTE = f"""{TRAFFIC_SEG_CTE},
traffic_valid AS (
  SELECT *, {_iso_utc('captured_text')} AS captured_at,
         CAST({_iso_utc('captured_text')} AS DATE) AS date_key,
         {_congestion('currentSpeed', 'freeFlowSpeed')} AS congestion_index,
         {_rush('hour')} AS is_rush_hour
  FROM traffic_seg
  WHERE station_id IS NOT NULL AND currentSpeed IS NOT NULL AND hour IS NOT NULL AND currentSpeed > 0
)"""

_TRAFFIC_ORDER = """captured_at DESC NULLS LAST, sample_lat DESC NULLS LAST, sample_lon DESC NULLS LAST,
  currentSpeed DESC NULLS LAST, freeFlowSpeed DESC NULLS LAST"""

SILVER_TRAFFIC_CTE = f"""{VALID_TRAFFIC_CTE},
silver_traffic AS (
  SELECT station_id, date_key, hour, captured_at, sample_lat, sample_lon, currentSpeed, freeFlowSpeed,
         congestion_index, is_rush_hour
  FROM traffic_valid
  QUALIFY row_number() OVER (PARTITION BY station_id, date_key, hour ORDER BY {_TRAFFIC_ORDER}) = 1
)"""

HOURLY_CTE = f"""{SILVER_AIR_CTE},
{SILVER_TRAFFIC_CTE},
air_hourly AS (
  SELECT station_id, date_key, hour, avg(aqi) AS avg_aqi, avg(value) AS avg_pm25, max(aqi) AS max_aqi,
         count(*) AS sensor_readings
  FROM silver_air GROUP BY ALL
),
traffic_hourly AS (
  SELECT station_id, date_key, hour, avg(currentSpeed) AS avg_speed_kmph,
         avg(congestion_index) AS avg_congestion_index, bool_or(is_rush_hour) AS is_rush_hour,
         count(*) AS traffic_samples
  FROM silver_traffic GROUP BY ALL
),
gold AS (
  SELECT a.station_id, a.date_key, a.hour, avg_aqi, avg_pm25, max_aqi, sensor_readings,
         avg_speed_kmph, avg_congestion_index, is_rush_hour, traffic_samples
  FROM air_hourly a JOIN traffic_hourly t
    ON a.station_id = t.station_id AND a.date_key = t.date_key AND a.hour = t.hour
)"""


def _with(cte: str, body: str) -> str:
    return f"WITH {cte.strip()}\n{body.strip()}"


SILVER_AIR_SQL = _with(SILVER_AIR_CTE, "SELECT * FROM silver_air")
SILVER_TRAFFIC_SQL = _with(SILVER_TRAFFIC_CTE, "SELECT * FROM silver_traffic")
AIR_CELL_HOURLY_SQL = _with(HOURLY_CTE, "SELECT * FROM air_hourly")
TRAFFIC_CELL_HOURLY_SQL = _with(HOURLY_CTE, "SELECT * FROM traffic_hourly")
GOLD_HOURLY_SQL = _with(HOURLY_CTE, "SELECT * FROM gold")

_POSITION = r"regexp_full_match(station_id, '-?[0-9]+(\.[0-9]+)?_-?[0-9]+(\.[0-9]+)?')"
CELL_NEIGHBOUR_PAIRS_SQL = _with(
    HOURLY_CTE,
    f"""
, t AS (SELECT *, round(100 * TRY_CAST(split_part(station_id, '_', 1) AS DOUBLE)) AS lat,
               round(100 * TRY_CAST(split_part(station_id, '_', 2) AS DOUBLE)) AS lon
        FROM traffic_hourly WHERE {_POSITION}),
a AS (SELECT *, round(100 * TRY_CAST(split_part(station_id, '_', 1) AS DOUBLE)) AS lat,
             round(100 * TRY_CAST(split_part(station_id, '_', 2) AS DOUBLE)) AS lon
      FROM air_hourly WHERE {_POSITION})
SELECT t.station_id, t.date_key, t.hour, a.station_id AS neighbour_id, CAST(a.lat - t.lat AS INTEGER) AS lat_step,
       CAST(a.lon - t.lon AS INTEGER) AS lon_step, avg_speed_kmph, avg_congestion_index, is_rush_hour,
       avg_aqi, avg_pm25, sensor_readings
FROM t JOIN a ON t.date_key = a.date_key AND t.hour = a.hour
WHERE abs(a.lat - t.lat) <= 1 AND abs(a.lon - t.lon) <= 1 AND (a.lat <> t.lat OR a.lon <> t.lon)""",
)
LAND_SENSOR_MANIFESTS_SQL = """SELECT run_ts, city, location_id, name, coordinates.latitude AS latitude,
       coordinates.longitude AS longitude, timezone_offset, is_mobile
FROM air_locations"""

TRAFFIC_CELL_HOURLY_ALL_SAMPLES_SQL = _with(
    VALID_TRAFFIC_CTE,
    """
, samples AS (SELECT DISTINCT * EXCLUDE (captured_text) FROM traffic_valid)
SELECT station_id, date_key, hour, avg(currentSpeed) AS avg_speed_kmph,
       avg(congestion_index) AS avg_congestion_index, bool_or(is_rush_hour) AS is_rush_hour,
       count(*) AS traffic_samples
FROM samples GROUP BY ALL""",
)

RUSH_HOUR_SUMMARY_SQL = _with(
    HOURLY_CTE,
    f"""SELECT is_rush_hour, {_round('avg(avg_aqi)', 1)} AS mean_aqi,
       {_round('avg(avg_congestion_index)', 3)} AS mean_congestion
FROM gold GROUP BY is_rush_hour""",
)
HOURLY_PROFILE_SQL = _with(
    HOURLY_CTE,
    "SELECT hour, avg(avg_aqi) AS avg_aqi, avg(avg_congestion_index) AS avg_congestion_index FROM gold GROUP BY hour",
)
RUSH_HOUR_LABELLED_SQL = _with(
    HOURLY_CTE,
    """SELECT CASE WHEN is_rush_hour THEN 'Rush Hour' ELSE 'Non-Rush Hour' END AS label, avg(avg_aqi) AS mean_aqi
FROM gold GROUP BY 1""",
)
WORST_HOURS_SQL = _with(
    HOURLY_CTE,
    f""", per_hour AS (SELECT hour, {_round('avg(avg_aqi)', 1)} AS avg_aqi FROM gold GROUP BY hour)
SELECT hour, avg_aqi, CAST(row_number() OVER (ORDER BY avg_aqi DESC NULLS LAST, hour) AS INTEGER) AS rank
FROM per_hour""",
)
GOLD_PREVIEW_SQL = _with(HOURLY_CTE, "SELECT * FROM gold ORDER BY station_id, date_key, hour LIMIT 20")
CONGESTION_AQI_POINTS_SQL = _with(
    HOURLY_CTE,
    "SELECT station_id, date_key, hour, avg_congestion_index, avg_aqi, is_rush_hour FROM gold",
)
GOLD_DAILY_ROLLUP_SQL = _with(
    HOURLY_CTE,
    """SELECT station_id, date_key, count(*) AS hours, avg(avg_aqi) AS mean_aqi, max(max_aqi) AS max_aqi,
       sum(sensor_readings) AS sensor_readings, avg(avg_speed_kmph) AS mean_speed_kmph,
       avg(avg_congestion_index) AS mean_congestion_index,
       avg(avg_aqi) FILTER (WHERE is_rush_hour) AS rush_mean_aqi,
       avg(avg_aqi) FILTER (WHERE NOT is_rush_hour) AS non_rush_mean_aqi
FROM gold GROUP BY station_id, date_key""",
)
CELL_RUSH_HOUR_GAP_SQL = _with(
    HOURLY_CTE,
    """, per_cell AS (
  SELECT station_id, count(*) FILTER (WHERE is_rush_hour) AS rush_hours,
         count(*) FILTER (WHERE NOT is_rush_hour) AS non_rush_hours,
         avg(avg_aqi) FILTER (WHERE is_rush_hour) AS rush_mean_aqi,
         avg(avg_aqi) FILTER (WHERE NOT is_rush_hour) AS non_rush_mean_aqi
  FROM gold GROUP BY station_id)
SELECT *, rush_mean_aqi - non_rush_mean_aqi AS gap FROM per_cell""",
)
_GOLD_NUMERIC = ("hour", "avg_aqi", "avg_pm25", "max_aqi", "sensor_readings", "avg_speed_kmph",
                 "avg_congestion_index", "traffic_samples")
DESCRIBE_GOLD_SQL = _with(
    HOURLY_CTE,
    ", long AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS x FROM gold" for c in _GOLD_NUMERIC)
    + """)
SELECT column_name, count(x) AS count, avg(x) AS mean, CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS std,
       min(x) AS min, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75,
       max(x) AS max
FROM long WHERE x IS NOT NULL GROUP BY column_name""",
)
_CORR = ("avg_aqi", "avg_pm25", "avg_speed_kmph", "avg_congestion_index", "hour")
GOLD_CORRELATIONS_SQL = _with(
    HOURLY_CTE,
    "\n UNION ALL ".join(
        f"""SELECT '{a}' AS x, '{b}' AS y,
  CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2
        AND stddev_samp({a}) FILTER (WHERE {b} IS NOT NULL) > 0 AND stddev_samp({b}) FILTER (WHERE {a} IS NOT NULL) > 0
       THEN covar_samp({a}, {b}) / (stddev_samp({a}) FILTER (WHERE {b} IS NOT NULL)
                                    * stddev_samp({b}) FILTER (WHERE {a} IS NOT NULL)) END AS r
FROM gold"""
        for a in _CORR
        for b in _CORR
    ),
)

CELL_KEYS_SQL = f"""SELECT latitude, longitude, {_cell('latitude', 'longitude')} AS station_id
FROM (SELECT DISTINCT coordinates.latitude AS latitude, coordinates.longitude AS longitude FROM air_records)"""

TIME_KEYS_SQL = f"""SELECT measured_at_utc, CAST(measured_at_utc AS DATE) AS date_key,
       CAST(hour(measured_at_utc) AS INTEGER) AS hour
FROM (SELECT DISTINCT {_strict_utc('"date".utc')} AS measured_at_utc FROM air_records)
WHERE measured_at_utc IS NOT NULL"""

PM25_TO_AQI_SQL = f"""SELECT value, {_aqi('value')} AS aqi
FROM (SELECT DISTINCT value FROM air_records WHERE NOT isnan(value) AND value BETWEEN 0 AND 1000)"""

CONGESTION_INDEX_SQL = f"""SELECT currentSpeed, freeFlowSpeed, {_congestion('currentSpeed', 'freeFlowSpeed')} AS congestion_index
FROM (SELECT DISTINCT CAST(s.currentSpeed AS DOUBLE) AS currentSpeed, CAST(s.freeFlowSpeed AS DOUBLE) AS freeFlowSpeed
      FROM traffic_runs, unnest(segments) AS u(s) WHERE s.currentSpeed > 0)"""

RUSH_HOUR_FLAG_SQL = f"""SELECT hour, {_rush('hour')} AS is_rush_hour
FROM (SELECT DISTINCT CAST(s."hour" AS INTEGER) AS hour FROM traffic_runs, unnest(segments) AS u(s))"""

PARSE_AIR_TIMES_SQL = f"""SELECT utc_text, {_strict_utc('utc_text')} AS measured_at_utc
FROM (SELECT DISTINCT "date".utc AS utc_text FROM air_records WHERE "date".utc IS NOT NULL)"""

FLATTEN_AIR_READINGS_SQL = """SELECT run_ts, CAST(location_id AS VARCHAR) AS location_id, location_name, city, parameter,
       value, unit, "date".utc AS measured_at_utc_text, coordinates.latitude AS lat, coordinates.longitude AS lon
FROM air_records"""

FILTER_VALID_AIR_SQL = _with(
    VALID_AIR_CTE,
    "SELECT run_ts, location_id, location_name, city, parameter, value, unit, measured_at_utc, lat, lon FROM air_valid",
)

FILTER_VALID_TRAFFIC_SQL = _with(
    VALID_TRAFFIC_CTE,
    "SELECT station_id, sample_lat, sample_lon, hour, captured_at, currentSpeed, freeFlowSpeed FROM traffic_valid",
)

CITY_DAILY_AQI_SQL = _with(
    SILVER_AIR_CTE,
    """SELECT city, date_key, avg(aqi) AS mean_aqi, max(aqi) AS max_aqi, count(DISTINCT location_id) AS sensors,
       count(*) AS sensor_hours
FROM silver_air GROUP BY city, date_key""",
)
AQI_BAND_HOURS_SQL = _with(
    SILVER_AIR_CTE,
    """SELECT city, date_key,
       CASE WHEN aqi <= 50 THEN '0-50' WHEN aqi <= 100 THEN '50-100' WHEN aqi <= 150 THEN '100-150'
            WHEN aqi <= 200 THEN '150-200' WHEN aqi <= 300 THEN '200-300' END AS aqi_range,
       count(*) AS sensor_hours, count(DISTINCT location_id) AS sensors
FROM silver_air GROUP BY ALL""",
)
CLOSURE_HOURS_SQL = _with(
    TRAFFIC_SEG_CTE,
    f""", keyed AS (
  SELECT station_id, CAST({_iso_utc('captured_text')} AS DATE) AS date_key, hour,
         coalesce(roadClosure = 'true' OR currentSpeed = 0, false) AS closed
  FROM traffic_seg
),
per_hour AS (
  SELECT station_id, date_key, hour, bool_or(closed) AS closed FROM keyed
  WHERE station_id IS NOT NULL AND date_key IS NOT NULL AND hour IS NOT NULL GROUP BY ALL
)
SELECT station_id, date_key, count(*) AS sampled_hours, count(*) FILTER (WHERE closed) AS closed_hours
FROM per_hour GROUP BY ALL""",
)
SENSOR_OFFSETS_SQL = _with(
    SILVER_AIR_CTE,
    """, located AS (SELECT * FROM silver_air WHERE contains(station_id, '_')),
cells AS (SELECT station_id, date_key, hour, sum(value) AS s, count(*) AS n FROM located GROUP BY ALL),
shared AS (
  SELECT l.location_id, l.value - (c.s - l.value) / (c.n - 1) AS d
  FROM located l JOIN cells c USING (station_id, date_key, hour) WHERE c.n > 1
)
SELECT location_id, count(*) AS shared_hours, avg(d) AS mean_offset, avg(abs(d)) AS mean_abs_offset
FROM shared GROUP BY location_id""",
)
SENSOR_LATEST_READING_SQL = _with(
    SILVER_AIR_CTE,
    """SELECT location_id, measured_at_utc, value, aqi, station_id FROM silver_air
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY measured_at_utc DESC) = 1""",
)
SENSOR_HOUR_GAPS_SQL = _with(
    SILVER_AIR_CTE,
    """, slots AS (SELECT location_id, CAST(date_key AS TIMESTAMP) + to_hours(hour) AS slot FROM silver_air)
SELECT location_id, min(slot) AS first_hour, max(slot) AS last_hour, count(*) AS hours_present,
       CAST(date_diff('hour', min(slot), max(slot)) + 1 - count(*) AS BIGINT) AS hours_missing
FROM slots GROUP BY location_id""",
)
CELL_PAIRING_COVERAGE_SQL = _with(
    HOURLY_CTE,
    """, a AS (SELECT station_id, count(*) AS n FROM air_hourly WHERE date_key IS NOT NULL GROUP BY 1),
t AS (SELECT station_id, count(*) AS n FROM traffic_hourly WHERE date_key IS NOT NULL GROUP BY 1),
g AS (SELECT station_id, count(*) AS n FROM gold GROUP BY 1),
cells AS (SELECT station_id FROM a UNION SELECT station_id FROM t)
SELECT c.station_id, coalesce(a.n, 0) AS air_hours, coalesce(t.n, 0) AS traffic_hours,
       coalesce(g.n, 0) AS joined_hours
FROM cells c LEFT JOIN a USING (station_id) LEFT JOIN t USING (station_id) LEFT JOIN g USING (station_id)""",
)

REJECTED_AIR_ROWS_SQL = f"""WITH rows AS (
  SELECT run_ts, location_id AS landed_id, CAST(location_id AS VARCHAR) AS location_id, location_name, city,
         parameter, value, unit, "date".utc AS utc_text, coordinates.latitude AS lat,
         coordinates.longitude AS lon, {_strict_utc('"date".utc')} AS measured_at_utc
  FROM air_records
),
reasoned AS (
  SELECT *, CASE WHEN value IS NULL OR isnan(value) THEN 'missing_value'
                 WHEN measured_at_utc IS NULL THEN 'bad_time'
                 WHEN location_id IS NULL THEN 'missing_location'
                 WHEN NOT (value BETWEEN 0 AND 1000) THEN 'out_of_range' END AS reason
  FROM rows
),
valid AS (
  SELECT *, CAST(measured_at_utc AS DATE) AS date_key, hour(measured_at_utc) AS hour FROM reasoned
  WHERE reason IS NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY location_id, date_key, hour ORDER BY {_AIR_ORDER},
                               run_ts ASC NULLS LAST) AS rn
  FROM valid
)
SELECT run_ts, landed_id AS location_id, utc_text, value, reason FROM reasoned WHERE reason IS NOT NULL
UNION ALL
SELECT run_ts, landed_id AS location_id, utc_text, value, 'superseded' FROM ranked WHERE rn > 1"""

SENSOR_QUALITY_REPORT_SQL = f"""WITH rej AS ({REJECTED_AIR_ROWS_SQL}),
raw AS (SELECT location_id, count(*) AS raw FROM air_records GROUP BY 1),
r AS (SELECT location_id, count(*) AS rejected,
             count(*) FILTER (WHERE reason = 'missing_value') AS missing_value,
             count(*) FILTER (WHERE reason = 'bad_time') AS bad_time,
             count(*) FILTER (WHERE reason = 'missing_location') AS missing_location,
             count(*) FILTER (WHERE reason = 'out_of_range') AS out_of_range,
             count(*) FILTER (WHERE reason = 'superseded') AS superseded
      FROM rej GROUP BY 1)
SELECT raw.location_id, raw.raw, raw.raw - coalesce(r.rejected, 0) AS kept,
       coalesce(missing_value, 0) AS missing_value, coalesce(bad_time, 0) AS bad_time,
       coalesce(missing_location, 0) AS missing_location, coalesce(out_of_range, 0) AS out_of_range,
       coalesce(superseded, 0) AS superseded
FROM raw LEFT JOIN r ON raw.location_id IS NOT DISTINCT FROM r.location_id"""

REJECTED_TRAFFIC_SEGMENTS_SQL = f"""WITH seg AS (
  SELECT run_ts, s.sample_lat AS sample_lat, s.sample_lon AS sample_lon, s.captured_at AS captured_text,
         s.station_id AS station_id, s.currentSpeed AS landed_speed, CAST(s."hour" AS INTEGER) AS hour,
         CAST(s.currentSpeed AS DOUBLE) AS currentSpeed, CAST(s.freeFlowSpeed AS DOUBLE) AS freeFlowSpeed
  FROM traffic_runs, unnest(segments) AS u(s)
),
reasoned AS (
  SELECT *, {_iso_utc('captured_text')} AS captured_at, CAST({_iso_utc('captured_text')} AS DATE) AS date_key,
         CASE WHEN station_id IS NULL THEN 'missing_station' WHEN currentSpeed IS NULL THEN 'missing_speed'
              WHEN hour IS NULL THEN 'missing_hour' WHEN currentSpeed <= 0 THEN 'not_moving' END AS reason
  FROM seg
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station_id, date_key, hour ORDER BY {_TRAFFIC_ORDER},
                               run_ts ASC NULLS LAST) AS rn
  FROM reasoned WHERE reason IS NULL
)
SELECT run_ts, sample_lat, sample_lon, captured_text AS captured_at, station_id, landed_speed AS currentSpeed, reason
FROM reasoned WHERE reason IS NOT NULL
UNION ALL
SELECT run_ts, sample_lat, sample_lon, captured_text, station_id, landed_speed, 'superseded' FROM ranked WHERE rn > 1"""

DUPLICATE_LANDINGS_SQL = """SELECT location_id, "date".utc AS utc_text, count(*) AS copies, count(DISTINCT run_ts) AS runs,
       count(DISTINCT value) AS distinct_values
FROM air_records WHERE location_id IS NOT NULL AND "date".utc IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 1"""

LATE_LANDINGS_SQL = f"""WITH t AS (
  SELECT run_ts, location_id, "date".utc AS utc_text, {_strict_utc('"date".utc')} AS ts, {_run_time('run_ts')} AS run
  FROM air_records
)
SELECT run_ts, location_id, utc_text, epoch_us(run - ts) / 3600000000.0 AS lateness_hours
FROM t WHERE ts < run - INTERVAL 7 DAY"""

REKEY_TRAFFIC_STATIONS_SQL = f"""SELECT sample_lat, sample_lon, station_id, {_cell('sample_lat', 'sample_lon')} AS rekeyed,
       station_id IS NULL OR station_id <> {_cell('sample_lat', 'sample_lon')} AS changed
FROM (SELECT DISTINCT s.sample_lat AS sample_lat, s.sample_lon AS sample_lon, s.station_id AS station_id
      FROM traffic_runs, unnest(segments) AS u(s))"""

DERIVE_RUN_WINDOWS_SQL = f"""SELECT run_ts, strftime({_run_time('run_ts')} - INTERVAL 7 DAY, '%Y-%m-%dT%H:%M:%SZ') AS date_from,
       strftime({_run_time('run_ts')}, '%Y-%m-%dT%H:%M:%SZ') AS date_to
FROM (SELECT DISTINCT run_ts FROM air_records)"""

SELECT_LOOKBACK_WINDOW_SQL = f"""SELECT * FROM air_records
WHERE parameter = 'pm25'
  AND {_strict_utc('"date".utc')} BETWEEN {_run_time('run_ts')} - INTERVAL 7 DAY AND {_run_time('run_ts')}"""

EXTRACT_CITY_LOCATIONS_SQL = """SELECT city, location_id,
       arg_max(name, struct_pack(r := run_ts, n := name)) FILTER (WHERE name IS NOT NULL) AS name,
       arg_max(coordinates.latitude, struct_pack(r := run_ts, a := coordinates.latitude, o := coordinates.longitude))
         FILTER (WHERE coordinates IS NOT NULL) AS latitude,
       arg_max(coordinates.longitude, struct_pack(r := run_ts, a := coordinates.latitude, o := coordinates.longitude))
         FILTER (WHERE coordinates IS NOT NULL) AS longitude,
       count(*) AS runs
FROM air_locations GROUP BY city, location_id"""

ENRICH_READINGS_WITH_LOCATIONS_SQL = """WITH m AS (
  SELECT run_ts, location_id, min(struct_pack(c := city, n := coalesce(name, CAST(location_id AS VARCHAR)))) AS e
  FROM air_locations GROUP BY 1, 2
)
SELECT a.run_ts, a.location_id,
       CASE WHEN m.e IS NOT NULL THEN m.e.n ELSE a.location_name END AS location_name,
       coalesce(m.e.c, a.city) AS city, parameter, value, unit, "date".utc AS date_utc,
       coordinates.latitude AS latitude, coordinates.longitude AS longitude
FROM air_records a LEFT JOIN m ON a.run_ts = m.run_ts AND a.location_id = m.location_id"""

SAMPLE_GRID_POINTS_SQL = f"""WITH b AS (
  SELECT box_id, city, grid_steps AS s,
         CAST(trim(split_part(bbox, ',', 1)) AS DOUBLE) AS min_lon, CAST(trim(split_part(bbox, ',', 2)) AS DOUBLE) AS min_lat,
         CAST(trim(split_part(bbox, ',', 3)) AS DOUBLE) AS max_lon, CAST(trim(split_part(bbox, ',', 4)) AS DOUBLE) AS max_lat
  FROM city_boxes
),
g AS (
  SELECT box_id, city, CAST(i AS INTEGER) AS i, CAST(j AS INTEGER) AS j,
         {_round('min_lat + i * ((max_lat - min_lat) / s)', 6)} AS lat,
         {_round('min_lon + j * ((max_lon - min_lon) / s)', 6)} AS lon
  FROM b, range(0, s + 1) AS ri(i), range(0, s + 1) AS rj(j)
)
SELECT *, {_cell('lat', 'lon')} AS station_id FROM g"""


PARSE_TRAFFIC_TIMES_SQL = f"""SELECT captured_at, {_iso_utc('captured_at')} AS captured_at_utc
FROM (SELECT DISTINCT s.captured_at AS captured_at FROM traffic_runs, unnest(segments) AS u(s)
      WHERE s.captured_at IS NOT NULL)"""

UNNEST_TRAFFIC_SEGMENTS_SQL = """SELECT s.frc AS frc, s.currentSpeed AS currentSpeed, s.freeFlowSpeed AS freeFlowSpeed,
       s.currentTravelTime AS currentTravelTime, s.freeFlowTravelTime AS freeFlowTravelTime,
       s.confidence AS confidence, s.roadClosure AS roadClosure, s.coordinates AS coordinates,
       s.sample_lat AS sample_lat, s.sample_lon AS sample_lon, s.captured_at AS captured_at, s."hour" AS hour,
       s.station_id AS station_id
FROM traffic_runs, unnest(segments) AS u(s)"""

CONFORM_TRAFFIC_SEGMENTS_SQL = _with(
    TRAFFIC_SEG_CTE,
    """SELECT station_id, sample_lat, sample_lon, hour, captured_text AS captured_at, currentSpeed, freeFlowSpeed,
       currentTravelTime, freeFlowTravelTime, confidence, roadClosure
FROM traffic_seg""",
)

CONFORM_AIR_RECORDS_SQL = """SELECT CAST(location_id AS VARCHAR) AS location_id, location_name, city, parameter, value, unit,
       "date", coordinates
FROM air_records"""

MODEL_FEATURES_CTE = f"""{HOURLY_CTE},
features AS (
  SELECT station_id, date_key, hour, avg_speed_kmph, avg_congestion_index,
         CASE WHEN is_rush_hour THEN 1.0e0 ELSE 0.0e0 END AS is_rush_hour,
         sin(2 * pi() * hour / 24.0e0) AS hour_sin, cos(2 * pi() * hour / 24.0e0) AS hour_cos,
         avg_aqi AS label
  FROM gold
  WHERE avg_aqi IS NOT NULL AND NOT isnan(avg_aqi) AND avg_speed_kmph IS NOT NULL AND NOT isnan(avg_speed_kmph)
    AND avg_congestion_index IS NOT NULL AND NOT isnan(avg_congestion_index)
)"""

MODEL_FEATURES_SQL = _with(MODEL_FEATURES_CTE, "SELECT * FROM features")

SPLIT_TRAIN_TEST_SQL = _with(
    MODEL_FEATURES_CTE,
    """SELECT station_id, date_key, hour,
       ('0x' || substr(md5('42|' || station_id || '|' || strftime(date_key, '%Y-%m-%d') || '|' || CAST(hour AS VARCHAR)),
                        1, 8))::BIGINT < 0.2e0 * 4294967296 AS is_test
FROM features""",
)

_FLOW = """WITH ok AS (
  SELECT requested_at, sample_lat, sample_lon, body FROM flow_responses
  WHERE status < 400 AND json_valid(body) AND json_type(body, '$.flowSegmentData') = 'OBJECT'
),
seg AS (
  SELECT requested_at, sample_lat, sample_lon, json_extract(body, '$.flowSegmentData') AS f FROM ok
)"""

EXTRACT_FLOW_SEGMENTS_SQL = _FLOW + """
SELECT timezone('UTC', requested_at) AS requested_at, sample_lat, sample_lon, f ->> 'frc' AS frc,
       try_cast(f ->> 'currentSpeed' AS DOUBLE) AS currentSpeed,
       try_cast(f ->> 'freeFlowSpeed' AS DOUBLE) AS freeFlowSpeed,
       try_cast(f ->> 'currentTravelTime' AS DOUBLE) AS currentTravelTime,
       try_cast(f ->> 'freeFlowTravelTime' AS DOUBLE) AS freeFlowTravelTime,
       try_cast(f ->> 'confidence' AS DOUBLE) AS confidence,
       try_cast(f ->> 'roadClosure' AS BOOLEAN) AS roadClosure,
       CAST(json_array_length(f, '$.coordinates.coordinate') AS INTEGER) AS polyline_points
FROM seg"""

STAMP_FLOW_SEGMENTS_SQL = _FLOW + f"""
SELECT sample_lat, sample_lon, try_cast(f ->> 'currentSpeed' AS DOUBLE) AS currentSpeed,
       try_cast(f ->> 'freeFlowSpeed' AS DOUBLE) AS freeFlowSpeed,
       TIMESTAMP '2026-04-01 08:05:00.123456' AS captured_at, 8 AS hour,
       {_cell('sample_lat', 'sample_lon')} AS station_id
FROM seg"""


LANDED_RECORDS_PER_RUN_SQL = """SELECT run_ts, city, count(*) AS records FROM air_records GROUP BY run_ts, city"""

ROW_AUDIT_SQL = _with(
    HOURLY_CTE,
    """SELECT 'air' AS feed, 'raw' AS stage, (SELECT count(*) FROM air_records) AS rows
UNION ALL SELECT 'air', 'valid', (SELECT count(*) FROM air_valid)
UNION ALL SELECT 'air', 'silver', (SELECT count(*) FROM silver_air)
UNION ALL SELECT 'air', 'removed', (SELECT count(*) FROM air_records) - (SELECT count(*) FROM silver_air)
UNION ALL SELECT 'traffic', 'raw', (SELECT count(*) FROM traffic_seg)
UNION ALL SELECT 'traffic', 'valid', (SELECT count(*) FROM traffic_valid)
UNION ALL SELECT 'traffic', 'silver', (SELECT count(*) FROM silver_traffic)
UNION ALL SELECT 'traffic', 'removed', (SELECT count(*) FROM traffic_seg) - (SELECT count(*) FROM silver_traffic)
UNION ALL SELECT 'gold', 'rows', (SELECT count(*) FROM gold)
UNION ALL SELECT 'gold', 'columns', 11""",
)

LAND_TRAFFIC_FLOW_SQL = _FLOW + f"""
SELECT sample_lat, sample_lon, timezone('UTC', requested_at) AS captured_at,
       CAST(hour(timezone('UTC', requested_at)) AS INTEGER) AS hour,
       {_cell('sample_lat', 'sample_lon')} AS station_id, f ->> 'frc' AS frc,
       try_cast(f ->> 'currentSpeed' AS DOUBLE) AS currentSpeed,
       try_cast(f ->> 'freeFlowSpeed' AS DOUBLE) AS freeFlowSpeed,
       try_cast(f ->> 'currentTravelTime' AS DOUBLE) AS currentTravelTime,
       try_cast(f ->> 'freeFlowTravelTime' AS DOUBLE) AS freeFlowTravelTime,
       try_cast(f ->> 'confidence' AS DOUBLE) AS confidence,
       try_cast(f ->> 'roadClosure' AS BOOLEAN) AS roadClosure
FROM seg"""

COUNTED_PAGES_CTE = """
pages AS (
  SELECT run_ts, location_id, page,
         CASE WHEN json_valid(body) AND json_type(body, '$.results') = 'ARRAY'
              THEN json_extract(body, '$.results') END AS results
  FROM measurement_pages
),
sized AS (
  SELECT *, coalesce(json_array_length(results), 0) AS n,
         page = row_number() OVER (PARTITION BY run_ts, location_id ORDER BY page) AS contiguous
  FROM pages
),
bounded AS (
  SELECT *, min(page) FILTER (WHERE contiguous AND n < 1000) OVER (PARTITION BY run_ts, location_id) AS last_page
  FROM sized
),
page_results AS (
  SELECT run_ts, location_id, page, unnest(CAST(results AS JSON[])) AS r
  FROM bounded WHERE contiguous AND (last_page IS NULL OR page <= last_page) AND results IS NOT NULL
),
flat_results AS (
  SELECT run_ts, location_id, page, r ->> 'location' AS location, r ->> 'parameter' AS parameter,
         try_cast(r ->> 'value' AS DOUBLE) AS value, r ->> 'unit' AS unit,
         r -> 'date' ->> 'utc' AS date_utc, r -> 'date' ->> 'local' AS date_local,
         try_cast(r -> 'coordinates' ->> 'latitude' AS DOUBLE) AS latitude,
         try_cast(r -> 'coordinates' ->> 'longitude' AS DOUBLE) AS longitude
  FROM page_results
)"""

FLATTEN_MEASUREMENT_PAGES_SQL = _with(COUNTED_PAGES_CTE, "SELECT * FROM flat_results")

LAND_AIR_MEASUREMENTS_SQL = _with(
    COUNTED_PAGES_CTE,
    """, manifest AS (
  SELECT run_ts, location_id, min(struct_pack(c := city, n := coalesce(name, CAST(location_id AS VARCHAR)))) AS e
  FROM air_locations GROUP BY 1, 2
)
SELECT f.run_ts, m.e.c AS city, f.location_id, m.e.n AS location_name, parameter, value, unit, date_utc, date_local,
       latitude, longitude
FROM flat_results f JOIN manifest m ON f.run_ts = m.run_ts AND f.location_id = m.location_id""",
)


_FEATURE_NAMES = ("avg_speed_kmph", "avg_congestion_index", "is_rush_hour", "hour_sin", "hour_cos")

STANDARDIZE_FEATURES_SQL = _with(
    MODEL_FEATURES_CTE,
    """, train AS (
  SELECT * FROM features
  WHERE NOT (('0x' || substr(md5('42|' || station_id || '|' || strftime(date_key, '%Y-%m-%d') || '|'
                                 || CAST(hour AS VARCHAR)), 1, 8))::BIGINT < 0.2e0 * 4294967296)
)
"""
    + "\nUNION ALL\n".join(
        f"SELECT {i + 1} AS position, '{f}' AS feature, avg({f}) AS mean, "
        f"CASE WHEN stddev_pop({f}) = 0 THEN 1.0e0 ELSE stddev_pop({f}) END AS scale FROM train"
        for i, f in enumerate(_FEATURE_NAMES)
    ),
)

REQUIRE_FEED_ROWS_SQL = """SELECT 'locations' AS feed, count(*) AS rows, count(*) > 0 AS ok FROM air_locations
UNION ALL
SELECT 'segments', coalesce(sum(len(segments)), 0), coalesce(sum(len(segments)), 0) > 0 FROM traffic_runs"""


_OFFSET_MINUTES = """CASE WHEN utc_offset[1] = '-' THEN -1 ELSE 1 END
  * (CAST(utc_offset[2:3] AS INTEGER) * 60 + CAST(utc_offset[5:6] AS INTEGER))"""
CITY_LOCAL_HOURS_SQL = _with(
    f"""{HOURLY_CTE},
boxes AS (
  SELECT box_id, city, {_OFFSET_MINUTES} AS minutes,
         {", ".join(f"CAST(trim(split_part(bbox, ',', {i})) AS DOUBLE) AS {c}" for i, c in enumerate(("west", "south", "east", "north"), 1))}
  FROM city_boxes
),
measured AS (
  SELECT lat, lon, measured_at_utc AS t, aqi, NULL AS congestion, 1 AS air FROM silver_air
  UNION ALL SELECT sample_lat, sample_lon, captured_at, NULL, congestion_index, 0 FROM silver_traffic WHERE captured_at IS NOT NULL
),
placed AS (
  SELECT box_id, city, CAST(hour(t + to_minutes(minutes)) AS INTEGER) AS local_hour, aqi, congestion, air
  FROM measured JOIN boxes ON lat BETWEEN south AND north AND lon BETWEEN west AND east
)""",
    f"""SELECT box_id, city, local_hour, {_rush('local_hour')} AS is_rush_hour, avg(aqi) AS mean_aqi, sum(air) AS sensor_hours,
       avg(congestion) AS mean_congestion, sum(1 - air) AS traffic_samples
FROM placed GROUP BY ALL""",
)
CONGESTION_LAG_EFFECT_SQL = _with(
    f"""{HOURLY_CTE},
pairs AS (
  SELECT k AS lag_hours, t.avg_congestion_index AS x, a.avg_aqi AS y
  FROM traffic_hourly t, range(13) AS lags(k), air_hourly a
  WHERE a.station_id = t.station_id AND a.date_key + to_hours(a.hour) = t.date_key + to_hours(t.hour) + to_hours(k)
)""",
    """SELECT CAST(k AS INTEGER) AS lag_hours, count(x) AS pairs,
       CASE WHEN count(x) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(y) > 0
            THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS r
FROM range(13) AS lags(k) LEFT JOIN pairs ON k = lag_hours GROUP BY k""",
)
POLLUTED_SPELLS_SQL = _with(
    f"""{HOURLY_CTE},
bad AS (
  SELECT *, date_key + to_hours(hour) AS t FROM air_hourly WHERE {_POSITION} AND round(avg_aqi, 6) > 100
),
numbered AS (
  SELECT *, t - to_hours(CAST(row_number() OVER (PARTITION BY station_id ORDER BY t) AS INTEGER)) AS spell FROM bad
)""",
    """SELECT n.station_id, min(t) AS first_hour, max(t) AS last_hour, count(*) AS hours, avg(avg_aqi) AS mean_aqi,
       max(max_aqi) AS peak_aqi, count(h.station_id) AS traffic_hours, avg(h.avg_congestion_index) AS mean_congestion
FROM numbered n LEFT JOIN traffic_hourly h ON n.station_id = h.station_id AND n.date_key = h.date_key AND n.hour = h.hour
GROUP BY n.station_id, spell""",
)

# Query name -> reference SQL, for every query the SQL can state exactly.
REFERENCE = {
    "city_local_hours": CITY_LOCAL_HOURS_SQL,
    "congestion_lag_effect": CONGESTION_LAG_EFFECT_SQL,
    "polluted_spells": POLLUTED_SPELLS_SQL,
    "cell_neighbour_pairs": CELL_NEIGHBOUR_PAIRS_SQL,
    "land_sensor_manifests": LAND_SENSOR_MANIFESTS_SQL,
    "cell_keys": CELL_KEYS_SQL,
    "time_keys": TIME_KEYS_SQL,
    "congestion_index": CONGESTION_INDEX_SQL,
    "rush_hour_flag": RUSH_HOUR_FLAG_SQL,
    "pm25_to_aqi": PM25_TO_AQI_SQL,
    "parse_air_times": PARSE_AIR_TIMES_SQL,
    "flatten_air_readings": FLATTEN_AIR_READINGS_SQL,
    "filter_valid_air": FILTER_VALID_AIR_SQL,
    "filter_valid_traffic": FILTER_VALID_TRAFFIC_SQL,
    "silver_air": SILVER_AIR_SQL,
    "silver_traffic": SILVER_TRAFFIC_SQL,
    "rekey_traffic_stations": REKEY_TRAFFIC_STATIONS_SQL,
    "rejected_air_rows": REJECTED_AIR_ROWS_SQL,
    "rejected_traffic_segments": REJECTED_TRAFFIC_SEGMENTS_SQL,
    "air_cell_hourly": AIR_CELL_HOURLY_SQL,
    "sensor_latest_reading": SENSOR_LATEST_READING_SQL,
    "traffic_cell_hourly": TRAFFIC_CELL_HOURLY_SQL,
    "traffic_cell_hourly_all_samples": TRAFFIC_CELL_HOURLY_ALL_SAMPLES_SQL,
    "gold_hourly": GOLD_HOURLY_SQL,
    "rush_hour_summary": RUSH_HOUR_SUMMARY_SQL,
    "hourly_profile": HOURLY_PROFILE_SQL,
    "rush_hour_labelled": RUSH_HOUR_LABELLED_SQL,
    "describe_gold": DESCRIBE_GOLD_SQL,
    "gold_correlations": GOLD_CORRELATIONS_SQL,
    "gold_preview": GOLD_PREVIEW_SQL,
    "worst_hours": WORST_HOURS_SQL,
    "congestion_aqi_points": CONGESTION_AQI_POINTS_SQL,
    "sensor_quality_report": SENSOR_QUALITY_REPORT_SQL,
    "duplicate_landings": DUPLICATE_LANDINGS_SQL,
    "late_landings": LATE_LANDINGS_SQL,
    "cell_pairing_coverage": CELL_PAIRING_COVERAGE_SQL,
    "sensor_hour_gaps": SENSOR_HOUR_GAPS_SQL,
    "cell_rush_hour_gap": CELL_RUSH_HOUR_GAP_SQL,
    "city_daily_aqi": CITY_DAILY_AQI_SQL,
    "aqi_band_hours": AQI_BAND_HOURS_SQL,
    "closure_hours": CLOSURE_HOURS_SQL,
    "sensor_offsets": SENSOR_OFFSETS_SQL,
    "gold_daily_rollup": GOLD_DAILY_ROLLUP_SQL,
    "derive_run_windows": DERIVE_RUN_WINDOWS_SQL,
    "select_lookback_window": SELECT_LOOKBACK_WINDOW_SQL,
    "extract_city_locations": EXTRACT_CITY_LOCATIONS_SQL,
    "enrich_readings_with_locations": ENRICH_READINGS_WITH_LOCATIONS_SQL,
    "sample_grid_points": SAMPLE_GRID_POINTS_SQL,
    "parse_traffic_times": PARSE_TRAFFIC_TIMES_SQL,
    "unnest_traffic_segments": UNNEST_TRAFFIC_SEGMENTS_SQL,
    "conform_traffic_segments": CONFORM_TRAFFIC_SEGMENTS_SQL,
    "conform_air_records": CONFORM_AIR_RECORDS_SQL,
    "model_features": MODEL_FEATURES_SQL,
    "split_train_test": SPLIT_TRAIN_TEST_SQL,
    "extract_flow_segments": EXTRACT_FLOW_SEGMENTS_SQL,
    "stamp_flow_segments": STAMP_FLOW_SEGMENTS_SQL,
    "write_landing_envelopes": LANDED_RECORDS_PER_RUN_SQL,
    "read_landing_json": CONFORM_AIR_RECORDS_SQL,
    "row_audit": ROW_AUDIT_SQL,
    "land_traffic_flow": LAND_TRAFFIC_FLOW_SQL,
    "flatten_measurement_pages": FLATTEN_MEASUREMENT_PAGES_SQL,
    "land_air_measurements": LAND_AIR_MEASUREMENTS_SQL,
    "etl_air_traffic_gold": GOLD_HOURLY_SQL,
    "register_gold_table": GOLD_HOURLY_SQL,
    "standardize_features": STANDARDIZE_FEATURES_SQL,
    "require_feed_rows": REQUIRE_FEED_ROWS_SQL,
}
