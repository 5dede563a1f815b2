"""Reference SQL (DuckDB) for the jobs, written as the plain relational definition.

Each constant is one standalone query over the input tables registered as
views under their names (``fleet_events``, ``source_files``,
``landed_files``, ``event_lines``). They state what the jobs compute in the
most direct form (literal joins, one window per whole track), without the
distribution-minded rewrites of the Spark jobs, and the tests hold each job
equal to its constant. Instants are naive UTC timestamps.
"""

from __future__ import annotations

from ..functions.geo import EARTH_RADIUS_KM


def _ts(expr: str) -> str:
    return f"timezone('UTC', CAST({expr} AS TIMESTAMPTZ))"


def _coord(expr: str) -> str:
    return f"coalesce(CAST(CAST({expr} AS DECIMAL(38,9)) AS VARCHAR), '_null_')"


def _haversine(lat1: str, lng1: str, lat2: str, lng2: str) -> str:
    # Clamp with CASE, not least(): least() skips NULLs and would turn a
    # missing neighbour into half the Earth's circumference.
    root = (
        f"sqrt(pow(sin(radians({lat2} - {lat1}) / 2), 2) + "
        f"cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lng2} - {lng1}) / 2), 2))"
    )
    return f"(2 * {EARTH_RADIUS_KM} * asin(CASE WHEN {root} > 1.0 THEN 1.0 ELSE {root} END))"


RAW_CTE = """raw AS (
  SELECT "event", "on", "at" AS created_at, organization_id, data.id AS id,
         data.location.lat AS location_lat, data.location.lng AS location_lng,
         data.location."at" AS location_created_at, data."start" AS "start", data.finish AS finish
  FROM fleet_events
)"""

STAGED_CTE = f"""staged AS (
  SELECT "event" AS event_type, "on" AS entity_type, {_ts('created_at')} AS updated_at, organization_id,
         id AS entity_id, location_lat AS entity_location_lat, location_lng AS entity_location_lng,
         {_ts('location_created_at')} AS entity_location_updated_at,
         {_ts('"start"')} AS operating_period_start, {_ts('finish')} AS operating_period_finish
  FROM raw
)"""

DIMS_CTE = f"""dim_entity AS (SELECT DISTINCT entity_id, entity_type FROM staged),
dim_organization AS (SELECT DISTINCT organization_id FROM staged),
dim_location AS (
  SELECT DISTINCT md5({_coord('entity_location_lat')} || '-' || {_coord('entity_location_lng')}) AS location_id,
         entity_location_lat AS location_lat, entity_location_lng AS location_lng
  FROM staged
)"""

FACT_CTE = """fct AS (
  SELECT md5(e.entity_id || '-' || coalesce(strftime(s.updated_at, '%Y-%m-%d %H:%M:%S.%f'), '_null_')) AS event_id,
         e.entity_id, s.updated_at, o.organization_id, l.location_id,
         s.operating_period_start, s.operating_period_finish, s.event_type
  FROM staged s
  JOIN dim_entity e ON s.entity_id = e.entity_id
  JOIN dim_organization o ON s.organization_id = o.organization_id
  LEFT JOIN dim_location l
    ON (s.entity_location_lat IS NULL) = (s.entity_location_lng IS NULL)
   AND (l.location_lat IS NULL) = (l.location_lng IS NULL)
   AND s.entity_location_lat IS NOT DISTINCT FROM l.location_lat
   AND s.entity_location_lng IS NOT DISTINCT FROM l.location_lng
)"""

PERIODS_CTE = """periods AS (
  SELECT period_id, organization_id, period_start, period_finish, updated_at FROM (
    SELECT entity_id AS period_id, organization_id, operating_period_start AS period_start,
           operating_period_finish AS period_finish, updated_at,
           row_number() OVER (PARTITION BY entity_id ORDER BY updated_at DESC NULLS LAST,
             operating_period_finish DESC, operating_period_start DESC, organization_id DESC NULLS LAST) AS rn
    FROM fct
    WHERE entity_id IS NOT NULL AND operating_period_start IS NOT NULL AND operating_period_finish IS NOT NULL
  ) WHERE rn = 1
)"""

POSITIONS_CTE = """positions AS (
  SELECT f.entity_id AS vehicle_id, f.organization_id, f.updated_at, l.location_lat AS lat, l.location_lng AS lng
  FROM fct f JOIN dim_location l ON f.location_id = l.location_id
  WHERE l.location_lat IS NOT NULL AND l.location_lng IS NOT NULL
)"""

PAIRS_CTE = """pairs AS (
  SELECT p.period_id, q.vehicle_id, p.organization_id, q.updated_at, q.lat, q.lng
  FROM positions q JOIN periods p
    ON q.organization_id = p.organization_id AND q.updated_at BETWEEN p.period_start AND p.period_finish
)"""

DISTANCE_CTE = f"""steps AS (
  SELECT period_id, vehicle_id, organization_id, lat, lng,
         lag(lat) OVER w AS plat, lag(lng) OVER w AS plng
  FROM pairs
  WINDOW w AS (PARTITION BY period_id, vehicle_id ORDER BY updated_at, lat, lng)
),
distances AS (
  SELECT period_id, vehicle_id, organization_id, count(*) AS positions,
         coalesce(sum({_haversine('plat', 'plng', 'lat', 'lng')}), 0.0) AS km
  FROM steps GROUP BY period_id, vehicle_id, organization_id
)"""

STAGED_POSITIONS_CTE = """spos AS (
  SELECT entity_id AS vehicle_id, organization_id, updated_at,
         entity_location_lat AS lat, entity_location_lng AS lng
  FROM staged
  WHERE entity_id IS NOT NULL AND updated_at IS NOT NULL
    AND entity_location_lat IS NOT NULL AND entity_location_lng IS NOT NULL
)"""

VEHICLE_DAY_CTE = f"""vday_steps AS (
  SELECT organization_id, vehicle_id, CAST(updated_at AS DATE) AS "day", lat, lng,
         lag(lat) OVER w AS plat, lag(lng) OVER w AS plng
  FROM spos WHERE organization_id IS NOT NULL
  WINDOW w AS (PARTITION BY organization_id, vehicle_id, CAST(updated_at AS DATE) ORDER BY updated_at, lat, lng)
),
vday AS (
  SELECT organization_id, vehicle_id, "day", count(*) AS positions,
         coalesce(sum({_haversine('plat', 'plng', 'lat', 'lng')}), 0.0) AS km
  FROM vday_steps GROUP BY organization_id, vehicle_id, "day"
),
odaily AS (
  SELECT organization_id, "day", count(*) AS vehicles, sum(positions) AS positions, sum(km) AS km
  FROM vday GROUP BY organization_id, "day"
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


BASE = (RAW_CTE, STAGED_CTE, DIMS_CTE, FACT_CTE)
PERIOD_BASE = BASE + (PERIODS_CTE, POSITIONS_CTE, PAIRS_CTE, DISTANCE_CTE)

FLATTEN_PAYLOAD_SQL = _with(RAW_CTE) + "SELECT * FROM raw"

DEDUPE_RAW_EVENTS_SQL = _with(RAW_CTE) + "SELECT DISTINCT * FROM raw"

STAGE_EVENTS_SQL = _with(RAW_CTE, STAGED_CTE) + "SELECT * FROM staged"

DIM_ENTITY_SQL = _with(*BASE) + "SELECT * FROM dim_entity"

DIM_ORGANIZATION_SQL = _with(*BASE) + "SELECT * FROM dim_organization"

DIM_LOCATION_SQL = _with(*BASE) + "SELECT * FROM dim_location"

FCT_EVENT_SQL = _with(*BASE) + "SELECT * FROM fct"

OPERATING_PERIODS_SQL = _with(*BASE, PERIODS_CTE) + "SELECT * FROM periods"

POSITIONS_IN_PERIOD_SQL = _with(*BASE, PERIODS_CTE, POSITIONS_CTE, PAIRS_CTE) + "SELECT * FROM pairs"

VEHICLE_DISTANCE_SQL = _with(*PERIOD_BASE) + "SELECT period_id, vehicle_id, positions, km FROM distances"

AVERAGE_DISTANCE_PER_PERIOD_SQL = _with(*PERIOD_BASE) + """SELECT period_id, organization_id,
  count(*) AS vehicles, avg(km) AS avg_km
FROM distances GROUP BY period_id, organization_id"""

PERIOD_FLEET_SUMMARY_SQL = _with(*PERIOD_BASE) + """SELECT d.period_id, d.organization_id, p.period_start, p.period_finish,
  count(*) AS vehicles, sum(d.positions) AS positions, sum(d.km) AS total_km,
  sum(d.km) / count(*) AS avg_km, max(d.km) AS max_km
FROM distances d JOIN periods p ON d.period_id = p.period_id
GROUP BY d.period_id, d.organization_id, p.period_start, p.period_finish"""

WEEKEND_VS_WEEKDAY_DISTANCE_SQL = _with(*PERIOD_BASE) + """, averages AS (
  SELECT period_id, count(*) AS vehicles, avg(km) AS avg_km FROM distances GROUP BY period_id
)
SELECT dayofweek(CAST(p.period_start AS DATE)) IN (0, 6) AS is_weekend,
       count(*) AS periods, sum(a.vehicles) AS vehicles, avg(a.avg_km) AS mean_avg_km
FROM averages a JOIN periods p ON a.period_id = p.period_id
GROUP BY 1"""

OPERATING_PERIOD_HISTORY_SQL = _with(*BASE) + """, own AS (
  SELECT * FROM fct WHERE operating_period_start IS NOT NULL AND operating_period_finish IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY entity_id, updated_at
    ORDER BY operating_period_finish DESC, operating_period_start DESC, organization_id DESC) = 1
), changed AS (
  SELECT *, (organization_id, operating_period_start, operating_period_finish) AS state FROM own
  QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY entity_id ORDER BY updated_at NULLS FIRST)
)
SELECT entity_id AS period_id, row_number() OVER w AS version, organization_id,
  operating_period_start AS period_start, operating_period_finish AS period_finish,
  updated_at AS valid_from, lead(updated_at) OVER w AS valid_to
FROM changed WINDOW w AS (PARTITION BY entity_id ORDER BY updated_at NULLS FIRST)"""

PERIOD_SERVICE_GAPS_SQL = _with(*BASE, PERIODS_CTE, POSITIONS_CTE, PAIRS_CTE) + """, points AS (
  SELECT period_id, updated_at AS t FROM pairs
  UNION SELECT period_id, unnest([period_start, period_finish]) FROM periods WHERE period_start <= period_finish
), silences AS (
  SELECT period_id, lag(t) OVER (PARTITION BY period_id ORDER BY t) AS gap_start, t AS gap_end FROM points
)
SELECT s.period_id, p.organization_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 60000000.0 AS minutes
FROM silences s JOIN periods p ON s.period_id = p.period_id WHERE gap_end - gap_start > INTERVAL 10 MINUTE"""

INVALID_PERIODS_SQL = _with(RAW_CTE, STAGED_CTE) + """SELECT * FROM (
  SELECT entity_id AS period_id, updated_at, event_type,
         CASE WHEN operating_period_start IS NULL THEN 'no_start'
              WHEN operating_period_finish IS NULL THEN 'no_finish'
              WHEN operating_period_finish < operating_period_start THEN 'finish_before_start' END AS reason
  FROM staged WHERE entity_type = 'operating_period'
) WHERE reason IS NOT NULL"""

OVERLAPPING_PERIODS_SQL = _with(*BASE, PERIODS_CTE) + """, ok AS (
  SELECT * FROM periods WHERE period_start <= period_finish AND organization_id IS NOT NULL
)
SELECT a.organization_id, a.period_id AS period_a, b.period_id AS period_b,
       greatest(a.period_start, b.period_start) AS overlap_start,
       least(a.period_finish, b.period_finish) AS overlap_end
FROM ok a JOIN ok b ON a.organization_id = b.organization_id AND a.period_id < b.period_id
WHERE greatest(a.period_start, b.period_start) <= least(a.period_finish, b.period_finish)"""

POSITIONS_OUTSIDE_PERIODS_SQL = _with(*BASE, PERIODS_CTE, POSITIONS_CTE) + """, marked AS (
  SELECT q.organization_id, CAST(q.updated_at AS DATE) AS "day",
         EXISTS (SELECT 1 FROM periods p WHERE p.organization_id = q.organization_id
                 AND q.updated_at BETWEEN p.period_start AND p.period_finish) AS inside
  FROM positions q WHERE q.updated_at IS NOT NULL
)
SELECT organization_id, "day", count(*) AS positions,
       count(*) FILTER (WHERE NOT inside) AS outside_positions,
       count(*) FILTER (WHERE NOT inside) / count(*) AS outside_share
FROM marked GROUP BY organization_id, "day\""""

VEHICLE_DAILY_DISTANCE_SQL = _with(RAW_CTE, STAGED_CTE, STAGED_POSITIONS_CTE) + f"""SELECT vehicle_id, "day",
  count(*) AS positions, coalesce(sum({_haversine('plat', 'plng', 'lat', 'lng')}), 0.0) AS km
FROM (
  SELECT vehicle_id, CAST(updated_at AS DATE) AS "day", lat, lng,
         lag(lat) OVER w AS plat, lag(lng) OVER w AS plng
  FROM spos
  WINDOW w AS (PARTITION BY vehicle_id, CAST(updated_at AS DATE) ORDER BY updated_at, lat, lng)
) GROUP BY vehicle_id, "day\""""

ORGANIZATION_DAILY_DISTANCE_SQL = (
    _with(RAW_CTE, STAGED_CTE, STAGED_POSITIONS_CTE, VEHICLE_DAY_CTE) + "SELECT * FROM odaily"
)

FLEET_DISTANCE_ROLLUP_SQL = _with(RAW_CTE, STAGED_CTE, STAGED_POSITIONS_CTE, VEHICLE_DAY_CTE) + """, d AS (
  SELECT organization_id, strftime("day", '%Y-%m') AS year_month, "day", km, positions FROM odaily
)
SELECT 'day' AS "level", organization_id, year_month, "day", sum(km) AS km, sum(positions) AS positions
  FROM d GROUP BY organization_id, year_month, "day"
UNION ALL
SELECT 'month', organization_id, year_month, NULL, sum(km), sum(positions) FROM d GROUP BY organization_id, year_month
UNION ALL
SELECT 'organization', organization_id, NULL, NULL, sum(km), sum(positions) FROM d GROUP BY organization_id
UNION ALL
SELECT 'total', NULL, NULL, NULL, sum(km), sum(positions) FROM d"""

TOP_VEHICLES_BY_DISTANCE_SQL = _with(RAW_CTE, STAGED_CTE, STAGED_POSITIONS_CTE, VEHICLE_DAY_CTE) + """, m AS (
  SELECT organization_id, strftime("day", '%Y-%m') AS year_month, vehicle_id, sum(km) AS km
  FROM vday GROUP BY 1, 2, 3
)
SELECT organization_id, year_month, CAST("rank" AS INTEGER) AS "rank", vehicle_id, km FROM (
  SELECT *, row_number() OVER (PARTITION BY organization_id, year_month ORDER BY km DESC, vehicle_id) AS "rank"
  FROM m
) WHERE "rank" <= 10"""

HOURLY_ACTIVE_VEHICLES_SQL = _with(RAW_CTE, STAGED_CTE, STAGED_POSITIONS_CTE) + """SELECT organization_id,
  date_trunc('hour', updated_at) AS hour_start, count(DISTINCT vehicle_id) AS vehicles, count(*) AS positions
FROM spos WHERE organization_id IS NOT NULL GROUP BY 1, 2"""

POSITION_HEATMAP_SQL = _with(RAW_CTE, STAGED_CTE, STAGED_POSITIONS_CTE) + """SELECT organization_id,
  CAST(floor(lat * 100.0) AS BIGINT) AS cell_lat, CAST(floor(lng * 100.0) AS BIGINT) AS cell_lng,
  count(*) AS positions, count(DISTINCT vehicle_id) AS vehicles
FROM spos WHERE organization_id IS NOT NULL GROUP BY 1, 2, 3"""

TRACK_STEPS_CTE = """track AS (
  SELECT vehicle_id, updated_at, lat, lng,
         lag(updated_at) OVER w AS pat, lag(lat) OVER w AS plat, lag(lng) OVER w AS plng
  FROM spos
  WINDOW w AS (PARTITION BY vehicle_id ORDER BY updated_at, lat, lng)
)"""

GPS_JUMP_OUTLIERS_SQL = _with(RAW_CTE, STAGED_CTE, STAGED_POSITIONS_CTE, TRACK_STEPS_CTE) + f""", s AS (
  SELECT vehicle_id, pat AS from_at, updated_at AS to_at, plat AS from_lat, plng AS from_lng,
         lat AS to_lat, lng AS to_lng, {_haversine('plat', 'plng', 'lat', 'lng')} AS km,
         (epoch_us(updated_at) - epoch_us(pat)) / 3600000000.0 AS hours
  FROM track WHERE pat IS NOT NULL
)
SELECT vehicle_id, from_at, to_at, from_lat, from_lng, to_lat, to_lng, km,
       CASE WHEN hours > 0 THEN km / hours END AS kmh
FROM s WHERE km > 0 AND (hours = 0 OR km / hours > 200)"""

VEHICLE_SPEED_STATS_SQL = _with(RAW_CTE, STAGED_CTE, STAGED_POSITIONS_CTE) + f""", s AS (
  SELECT vehicle_id, CAST(updated_at AS DATE) AS "day",
         {_haversine('lag(lat) OVER w', 'lag(lng) OVER w', 'lat', 'lng')} AS km,
         (epoch_us(updated_at) - epoch_us(lag(updated_at) OVER w)) / 1000000.0 AS secs
  FROM spos
  WINDOW w AS (PARTITION BY vehicle_id, CAST(updated_at AS DATE) ORDER BY updated_at, lat, lng)
), a AS (
  SELECT vehicle_id, "day", count(*) AS positions, coalesce(sum(km), 0.0) AS km,
         coalesce(sum(secs), 0.0) AS seconds,
         max(CASE WHEN secs > 0 THEN km / (secs / 3600.0) END) AS max_kmh
  FROM s GROUP BY 1, 2
)
SELECT vehicle_id, "day", positions, km, seconds,
       CASE WHEN seconds > 0 THEN km / (seconds / 3600.0) END AS avg_kmh, max_kmh
FROM a"""

VEHICLE_TRIPS_SQL = _with(RAW_CTE, STAGED_CTE, STAGED_POSITIONS_CTE, TRACK_STEPS_CTE) + f""", s AS (
  SELECT *, CASE WHEN pat IS NULL OR (epoch_us(updated_at) - epoch_us(pat)) > 600000000 THEN 1 ELSE 0 END AS is_start
  FROM track
), g AS (
  SELECT *, sum(is_start) OVER (PARTITION BY vehicle_id ORDER BY updated_at, lat, lng
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS trip
  FROM s
)
SELECT vehicle_id, min(updated_at) AS trip_start, max(updated_at) AS trip_end, count(*) AS positions,
       coalesce(sum(CASE WHEN is_start = 0 THEN {_haversine('plat', 'plng', 'lat', 'lng')} END), 0.0) AS km
FROM g GROUP BY vehicle_id, trip"""

ORGANIZATION_TRIPS_CTE = f"""osteps AS (
  SELECT *, lag(updated_at) OVER w AS pat, lag(lat) OVER w AS plat, lag(lng) OVER w AS plng
  FROM spos WHERE organization_id IS NOT NULL
  WINDOW w AS (PARTITION BY organization_id, vehicle_id ORDER BY updated_at, lat, lng)
), ostarts AS (
  SELECT *, CASE WHEN pat IS NULL OR epoch_us(updated_at) - epoch_us(pat) > 600000000 THEN 1 ELSE 0 END AS is_start
  FROM osteps
), onumbered AS (
  SELECT *, sum(is_start) OVER (PARTITION BY organization_id, vehicle_id ORDER BY updated_at, lat, lng
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS trip
  FROM ostarts
), otrips AS (
  SELECT organization_id, vehicle_id, min(updated_at) AS trip_start, max(updated_at) AS trip_end,
         min(row(updated_at, lat, lng)) AS a, max(row(updated_at, lat, lng)) AS b,
         coalesce(sum(CASE WHEN is_start = 0 THEN {_haversine('plat', 'plng', 'lat', 'lng')} END), 0.0) AS km
  FROM onumbered GROUP BY organization_id, vehicle_id, trip
)"""

TRIP_FLOWS_SQL = _with(RAW_CTE, STAGED_CTE, STAGED_POSITIONS_CTE, ORGANIZATION_TRIPS_CTE) + """SELECT organization_id,
  CAST(floor(a[2] * 100.0) AS BIGINT) AS from_cell_lat, CAST(floor(a[3] * 100.0) AS BIGINT) AS from_cell_lng,
  CAST(floor(b[2] * 100.0) AS BIGINT) AS to_cell_lat, CAST(floor(b[3] * 100.0) AS BIGINT) AS to_cell_lng,
  count(*) AS trips, count(DISTINCT vehicle_id) AS vehicles, avg(km) AS mean_km,
  avg((epoch_us(trip_end) - epoch_us(trip_start)) / 60000000.0) AS mean_minutes
FROM otrips GROUP BY 1, 2, 3, 4, 5"""

PEAK_VEHICLES_ON_ROAD_SQL = _with(RAW_CTE, STAGED_CTE, STAGED_POSITIONS_CTE, ORGANIZATION_TRIPS_CTE) + """, touched AS (
  SELECT *, CAST(unnest(generate_series(date_trunc('day', trip_start)::TIMESTAMP, trip_end, INTERVAL 1 DAY)) AS DATE) AS "day"
  FROM otrips
), moments AS (
  SELECT DISTINCT organization_id, "day", greatest(trip_start, CAST("day" AS TIMESTAMP)) AS moment FROM touched
), counted AS (
  SELECT m.organization_id, m."day", m.moment, count(DISTINCT t.vehicle_id) AS vehicles
  FROM moments m JOIN touched t ON t.organization_id = m.organization_id AND t."day" = m."day"
   AND m.moment BETWEEN t.trip_start AND t.trip_end
  GROUP BY 1, 2, 3
)
SELECT organization_id, "day", vehicles AS peak_vehicles, moment AS peak_at FROM (
  SELECT *, row_number() OVER (PARTITION BY organization_id, "day" ORDER BY vehicles DESC, moment) AS rn FROM counted
) WHERE rn = 1"""

VEHICLE_LATEST_POSITION_SQL = _with(RAW_CTE, STAGED_CTE, STAGED_POSITIONS_CTE) + """SELECT vehicle_id,
  organization_id, updated_at, lat, lng FROM (
  SELECT *, row_number() OVER (PARTITION BY vehicle_id
    ORDER BY updated_at DESC, lat DESC, lng DESC, organization_id DESC NULLS LAST) AS rn
  FROM spos
) WHERE rn = 1"""

STREAM_LATEST_POSITION_SQL = VEHICLE_LATEST_POSITION_SQL

REGISTRATION_CTE = """reg AS (
  SELECT entity_id AS vehicle_id, updated_at, event_type = 'register' AS is_reg
  FROM staged
  WHERE entity_type = 'vehicle' AND event_type IN ('register', 'deregister')
    AND entity_id IS NOT NULL AND updated_at IS NOT NULL
)"""

VEHICLE_REGISTRATION_STATUS_SQL = _with(RAW_CTE, STAGED_CTE, REGISTRATION_CTE) + """SELECT vehicle_id,
  CASE WHEN is_reg THEN 'registered' ELSE 'deregistered' END AS status, updated_at AS since FROM (
  SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY updated_at DESC, is_reg) AS rn FROM reg
) WHERE rn = 1"""

VEHICLE_REGISTRATION_SPELLS_SQL = _with(RAW_CTE, STAGED_CTE, STAGED_POSITIONS_CTE, REGISTRATION_CTE) + """, o AS (
  SELECT *, lag(is_reg) OVER (PARTITION BY vehicle_id ORDER BY updated_at, is_reg DESC) AS prev_reg FROM reg
), edges AS (
  SELECT * FROM o WHERE (is_reg AND coalesce(prev_reg, false) = false) OR (NOT is_reg AND coalesce(prev_reg, false))
), spells AS (
  SELECT vehicle_id, registered_at, deregistered_at FROM (
    SELECT vehicle_id, is_reg, updated_at AS registered_at,
           lead(updated_at) OVER (PARTITION BY vehicle_id ORDER BY updated_at, is_reg DESC) AS deregistered_at
    FROM edges
  ) WHERE is_reg
)
SELECT s.vehicle_id, s.registered_at, s.deregistered_at,
  (SELECT count(*) FROM spos p WHERE p.vehicle_id = s.vehicle_id AND p.updated_at >= s.registered_at
     AND (s.deregistered_at IS NULL OR p.updated_at <= s.deregistered_at)) AS positions
FROM spells s"""

FLEET_UTILIZATION_SQL = _with(RAW_CTE, STAGED_CTE, STAGED_POSITIONS_CTE, REGISTRATION_CTE) + """, o AS (
  SELECT *, lag(is_reg) OVER (PARTITION BY vehicle_id ORDER BY updated_at, is_reg DESC) AS prev_reg FROM reg
), spells AS (
  SELECT vehicle_id, is_reg, updated_at AS registered_at,
         lead(updated_at) OVER (PARTITION BY vehicle_id ORDER BY updated_at, is_reg DESC) AS deregistered_at
  FROM o WHERE is_reg <> coalesce(prev_reg, false)
), owned AS (
  SELECT s.*, (SELECT min(r.organization_id) FROM staged r WHERE r.entity_type = 'vehicle' AND r.event_type = 'register'
    AND r.entity_id = s.vehicle_id AND r.updated_at = s.registered_at) AS organization_id
  FROM spells s WHERE is_reg
), days AS (
  SELECT CAST(range AS DATE) AS "day" FROM range(DATE '2019-01-01', DATE '2023-12-31', INTERVAL 1 DAY)
), registered AS (
  SELECT organization_id, "day", count(DISTINCT vehicle_id) AS vehicles FROM owned JOIN days
    ON CAST(registered_at AS DATE) <= "day" AND (deregistered_at IS NULL OR CAST(deregistered_at AS DATE) >= "day")
  WHERE organization_id IS NOT NULL GROUP BY 1, 2
), active AS (
  SELECT organization_id, CAST(updated_at AS DATE) AS "day", count(DISTINCT (vehicle_id, date_trunc('hour', updated_at))) AS hours
  FROM spos WHERE organization_id IS NOT NULL AND CAST(updated_at AS DATE) IN (SELECT "day" FROM days) GROUP BY 1, 2
)
SELECT organization_id, "day", coalesce(hours, 0) AS vehicle_hours, coalesce(vehicles, 0) AS registered_vehicles,
       hours_per AS hours_per_vehicle
FROM (SELECT *, CASE WHEN vehicles > 0 THEN coalesce(hours, 0) / vehicles END AS hours_per
      FROM active FULL JOIN registered USING (organization_id, "day"))"""

CALENDAR_CTE = """cal AS (
  SELECT strftime(d, '%Y%m%d') AS date_id, strftime(d, '%Y-%m-%d') AS date_day, CAST(year(d) AS BIGINT) AS "year",
         strftime(d, '%Y-%m') AS year_month, lpad(CAST(month(d) AS VARCHAR), 2, '0') AS "month",
         CAST(day(d) AS BIGINT) AS "day", strftime(d, '%B') AS month_name, strftime(d, '%A') AS day_of_week,
         dayofweek(d) IN (0, 6) AS is_weekend
  FROM (SELECT CAST(range AS DATE) AS d FROM range(DATE '2019-01-01', DATE '2023-12-31', INTERVAL 1 DAY))
)"""

DIM_DATE_SQL = _with(CALENDAR_CTE) + "SELECT * FROM cal"

JOIN_DATE_SQL = _with(*BASE, CALENDAR_CTE) + """SELECT f.event_id, f.entity_id, f.updated_at, c.*
FROM fct f LEFT JOIN cal c ON CAST(f.updated_at AS DATE) = CAST(c.date_day AS DATE)"""

DAILY_EVENT_COUNTS_CALENDAR_SQL = _with(*BASE) + """, days AS (
  SELECT CAST(range AS DATE) AS d FROM range(DATE '2022-07-01', DATE '2024-01-01', INTERVAL 1 DAY)
), orgs AS (SELECT DISTINCT organization_id FROM fct WHERE organization_id IS NOT NULL),
counts AS (
  SELECT organization_id, CAST(updated_at AS DATE) AS d, count(*) AS n
  FROM fct WHERE organization_id IS NOT NULL AND updated_at IS NOT NULL GROUP BY 1, 2
)
SELECT o.organization_id, strftime(days.d, '%Y-%m-%d') AS date_day, dayofweek(days.d) IN (0, 6) AS is_weekend,
       coalesce(c.n, 0) AS events
FROM orgs o CROSS JOIN days LEFT JOIN counts c ON c.organization_id = o.organization_id AND c.d = days.d"""

FACT_BY_DAY_LAYOUT_SQL = _with(*BASE) + """SELECT CAST(updated_at AS DATE) AS "day", count(*) AS "rows"
FROM fct GROUP BY 1"""

CHECK_UNIQUE_SQL = _with(*BASE, CALENDAR_CTE) + """SELECT * FROM (
  SELECT 'dim_entity' AS table_name, 'entity_id' AS column_name, entity_id AS value, count(*) AS occurrences
    FROM dim_entity WHERE entity_id IS NOT NULL GROUP BY entity_id
  UNION ALL SELECT 'dim_date', 'date_id', date_id, count(*) FROM cal WHERE date_id IS NOT NULL GROUP BY date_id
  UNION ALL SELECT 'dim_location', 'location_id', location_id, count(*) FROM dim_location
    WHERE location_id IS NOT NULL GROUP BY location_id
  UNION ALL SELECT 'dim_organization', 'organization_id', organization_id, count(*) FROM dim_organization
    WHERE organization_id IS NOT NULL GROUP BY organization_id
  UNION ALL SELECT 'fct_event', 'event_id', event_id, count(*) FROM fct WHERE event_id IS NOT NULL GROUP BY event_id
) WHERE occurrences > 1"""

_NOT_NULL = [
    ("dim_date", "cal", ["date_id", "date_day", "year", "year_month", "month", "day", "month_name",
                         "day_of_week", "is_weekend"]),
]

NOT_NULL_ROWS = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_rows FROM {src}"
    for t, src, cols in _NOT_NULL
    for c in cols
)

CHECK_NOT_NULL_SQL = _with(*BASE, CALENDAR_CTE) + f"""SELECT table_name, column_name, null_rows, null_rows = 0 AS passed
FROM ({NOT_NULL_ROWS})"""

ACCEPTED_ROWS = """SELECT 'dim_entity' AS table_name, 'entity_type' AS column_name, entity_type AS value, count(*) AS "rows"
  FROM dim_entity WHERE entity_type IS NOT NULL AND entity_type NOT IN ('operating_period', 'vehicle')
  GROUP BY entity_type
UNION ALL
SELECT 'fct_event', 'event_type', event_type, count(*) FROM fct
  WHERE event_type IS NOT NULL AND event_type NOT IN ('create', 'register', 'deregister', 'update')
  GROUP BY event_type"""

CHECK_ACCEPTED_VALUES_SQL = _with(*BASE) + ACCEPTED_ROWS

ROW_COUNTS = """SELECT 'staging' AS table_name, 'raw_data' AS compared_to,
       (SELECT count(*) FROM staged) AS table_rows, (SELECT count(*) FROM raw) AS compared_rows
UNION ALL
SELECT 'fct_event', 'staging', (SELECT count(*) FROM fct), (SELECT count(*) FROM staged)"""

CHECK_ROW_COUNT_EQUAL_SQL = _with(*BASE) + f"""SELECT *, table_rows = compared_rows AS passed FROM ({ROW_COUNTS})"""

_UNIQUE = [
    ("dim_date", "cal", "date_id"),
]

UNIQUE_FAILURES = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'unique' AS \"check\", "
    f"(SELECT count(*) FROM (SELECT {c} FROM {src} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)) "
    f"AS failures"
    for t, src, c in _UNIQUE
)

RUN_DATA_CHECKS_SQL = _with(*BASE, CALENDAR_CTE) + f"""SELECT table_name, column_name, "check",
  CAST(failures AS BIGINT) AS failures, failures = 0 AS passed
FROM (
  {UNIQUE_FAILURES}
  UNION ALL
  SELECT table_name, column_name, 'not_null', null_rows FROM ({NOT_NULL_ROWS})
  UNION ALL
  SELECT t.table_name, t.column_name, 'accepted_values',
         (SELECT count(*) FROM ({ACCEPTED_ROWS}) a WHERE a.table_name = t.table_name)
  FROM (VALUES ('dim_entity', 'entity_type'), ('fct_event', 'event_type')) t(table_name, column_name)
  UNION ALL
  SELECT table_name, NULL, 'equal_rowcount', CASE WHEN table_rows = compared_rows THEN 0 ELSE 1 END
  FROM ({ROW_COUNTS})
)"""

DUPLICATE_EVENT_REPORT_SQL = """SELECT "event", data.id AS entity_id, "at", organization_id, source_key, count(*) AS copies
FROM fleet_events GROUP BY "event", "on", "at", organization_id, data, source_key HAVING count(*) > 1"""

ENTITY_TYPE_CONFLICTS_SQL = """SELECT data.id AS entity_id, list_sort(list_distinct(list("on"))) AS types, count(*) AS "rows"
FROM fleet_events WHERE data.id IS NOT NULL GROUP BY data.id
HAVING count(DISTINCT "on") >= 2"""

FILE_EVENT_STATS_SQL = f"""SELECT e.source_key, count(*) AS "rows", count(DISTINCT e.data.id) AS entities,
  min({_ts('e."at"')}) AS first_at, max({_ts('e."at"')}) AS last_at,
  any_value(s.size) AS size, any_value(timezone('UTC', s.modified_at)) AS modified_at,
  any_value(s.size) / count(*) AS bytes_per_row
FROM fleet_events e LEFT JOIN source_files s ON e.source_key = s.key
GROUP BY e.source_key"""

LATE_EVENT_REPORT_SQL = f"""WITH d AS (
  SELECT {_ts('e."at"')} AS at_ts,
         (epoch_us(timezone('UTC', s.modified_at)) - epoch_us({_ts('e."at"')})) / 1000000.0 AS delay
  FROM fleet_events e JOIN source_files s ON e.source_key = s.key WHERE e."at" IS NOT NULL
)
SELECT CAST(at_ts AS DATE) AS "day", count(*) AS "rows", count(*) FILTER (WHERE delay > 3600) AS late_rows,
       CAST(floor(max(delay)) AS BIGINT) AS max_delay_seconds,
       count(*) FILTER (WHERE delay > 3600) / count(*) AS late_share
FROM d GROUP BY 1"""

#: Every delay of each landing hour in ascending order; the job's quantiles are drawn from these.
LANDING_DELAYS_SQL = f"""WITH landed AS (
  SELECT key, min(timezone('UTC', landed_at)) AS landed_at FROM landed_files GROUP BY key
)
SELECT date_trunc('hour', landed_at) AS hour_start,
       list((epoch_us(landed_at) - epoch_us({_ts('e."at"')})) / 1000000.0 ORDER BY epoch_us(landed_at) - epoch_us({_ts('e."at"')})) AS delays
FROM fleet_events e JOIN landed ON e.source_key = landed.key WHERE e."at" IS NOT NULL GROUP BY 1"""

LIST_SOURCE_FILES_SQL = """SELECT key, timezone('UTC', modified_at) AS modified_at, size
FROM source_files WHERE suffix(key, '.json')"""

FILTER_MODIFIED_WINDOW_SQL = LIST_SOURCE_FILES_SQL + """
  AND timezone('UTC', modified_at) BETWEEN TIMESTAMP '2024-01-01 01:00:00' AND TIMESTAMP '2024-01-01 02:00:00'"""

SELECT_LOAD_BATCH_SQL = """SELECT key, timezone('UTC', modified_at) AS modified_at, size,
  (SELECT count(*) = 0 FROM landed_files) AS first_load
FROM source_files WHERE suffix(key, '.json') AND (
  (SELECT count(*) = 0 FROM landed_files)
  OR timezone('UTC', modified_at) BETWEEN TIMESTAMP '2024-01-01 01:00:00' AND TIMESTAMP '2024-01-01 02:00:00')"""

FIND_UNLANDED_FILES_SQL = """SELECT s.key, timezone('UTC', s.modified_at) AS modified_at,
  CASE WHEN NOT EXISTS (SELECT 1 FROM landed_files l WHERE l.key = s.key) THEN 'missing' ELSE 'stale' END AS reason,
  (SELECT timezone('UTC', max(l.landed_at)) FROM landed_files l WHERE l.key = s.key) AS last_landed_at
FROM source_files s
WHERE suffix(s.key, '.json')
  AND NOT EXISTS (SELECT 1 FROM landed_files l WHERE l.key = s.key AND l.source_modified_at >= s.modified_at)"""

FIND_RELANDED_FILES_SQL = """SELECT key, count(*) AS copies, count(DISTINCT source_modified_at) AS versions,
  timezone('UTC', min(landed_at)) AS first_landed_at, timezone('UTC', max(landed_at)) AS last_landed_at
FROM landed_files GROUP BY key HAVING count(*) >= 2"""

EXPIRE_RAW_FILES_SQL = """SELECT key, landed_at, size FROM (
  SELECT key, timezone('UTC', landed_at) AS landed_at, size,
         row_number() OVER (PARTITION BY key ORDER BY landed_at DESC, size DESC) AS rn
  FROM landed_files
) WHERE rn = 1 AND landed_at <= TIMESTAMP '2023-12-02 02:00:00'"""

STREAM_POSITIONS_PER_WINDOW_SQL = _with(RAW_CTE, STAGED_CTE, STAGED_POSITIONS_CTE) + """SELECT organization_id,
  time_bucket(INTERVAL 10 MINUTE, updated_at) AS window_start,
  time_bucket(INTERVAL 10 MINUTE, updated_at) + INTERVAL 10 MINUTE AS window_end,
  count(*) AS positions, count(DISTINCT vehicle_id) AS vehicles
FROM spos WHERE organization_id IS NOT NULL GROUP BY 1, 2, 3"""

STREAM_VEHICLE_SESSIONS_SQL = _with(RAW_CTE, STAGED_CTE, STAGED_POSITIONS_CTE, TRACK_STEPS_CTE) + """, s AS (
  SELECT *, CASE WHEN pat IS NULL OR (epoch_us(updated_at) - epoch_us(pat)) > 600000000 THEN 1 ELSE 0 END AS is_start
  FROM track
), g AS (
  SELECT *, sum(is_start) OVER (PARTITION BY vehicle_id ORDER BY updated_at, lat, lng
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sess
  FROM s
)
SELECT vehicle_id, min(updated_at) AS session_start, max(updated_at) AS session_end, count(*) AS positions
FROM g GROUP BY vehicle_id, sess"""

RAW_PARQUET_ROUNDTRIP_SQL = FLATTEN_PAYLOAD_SQL

REFRESH_WAREHOUSE_SQL = FCT_EVENT_SQL

_STRING_OK = "coalesce(json_type(tv, '{p}'), 'NULL') IN ('VARCHAR', 'NULL')"
_NUMBER_OK = "coalesce(json_type(tv, '{p}'), 'NULL') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'NULL')"
_OBJECT_OK = "coalesce(json_type(tv, '{p}'), 'NULL') IN ('OBJECT', 'NULL')"
_TYPE_CHECKS = " AND ".join(
    [_STRING_OK.format(p=p) for p in ("$.event", "$.on", "$.at", "$.organization_id", "$.data.id",
                                      "$.data.location.at", "$.data.start", "$.data.finish")]
    + [_NUMBER_OK.format(p=p) for p in ("$.data.location.lat", "$.data.location.lng")]
    + [_OBJECT_OK.format(p=p) for p in ("$.data", "$.data.location")]
)

VALIDATED_LINES_CTE = f"""stripped AS (
  SELECT key, line_no, line,
         CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS t
  FROM event_lines
),
texts AS (
  SELECT *, CASE WHEN json_valid(t) THEN t END AS tv FROM stripped
),
checked AS (
  SELECT *, CASE
      WHEN regexp_matches(line, '^\\s*$') THEN NULL
      WHEN tv IS NULL THEN 'not_json'
      WHEN json_type(tv) <> 'OBJECT' THEN 'not_object'
      WHEN NOT ({_TYPE_CHECKS}) THEN 'wrong_type'
    END AS reason,
    regexp_matches(line, '^\\s*$') AS blank
  FROM texts
),
validated AS (
  SELECT key, line_no, line, t, tv,
         CASE WHEN blank THEN 'blank' WHEN reason IS NULL THEN 'ok' ELSE 'bad' END AS status, reason
  FROM checked
),
good_lines AS (
  SELECT key, line_no,
         json_extract_string(tv, '$.event') AS "event", json_extract_string(tv, '$.on') AS "on",
         json_extract_string(tv, '$.at') AS created_at,
         json_extract_string(tv, '$.organization_id') AS organization_id,
         json_extract_string(tv, '$.data.id') AS id,
         CAST(json_extract(tv, '$.data.location.lat') AS DOUBLE) AS location_lat,
         CAST(json_extract(tv, '$.data.location.lng') AS DOUBLE) AS location_lng,
         json_extract_string(tv, '$.data.location.at') AS location_created_at,
         json_extract_string(tv, '$.data.start') AS "start",
         json_extract_string(tv, '$.data.finish') AS finish
  FROM validated WHERE status = 'ok'
)"""

VALIDATE_EVENT_LINES_SQL = _with(VALIDATED_LINES_CTE) + """SELECT v.key, v.line_no, v.status, v.reason,
  g."event", g.id AS entity_id, g.created_at
FROM validated v LEFT JOIN good_lines g ON v.key = g.key AND v.line_no = g.line_no"""

_RAW_SELECT = """"event", "on", created_at, organization_id, id, location_lat, location_lng,
       location_created_at, "start", finish"""

APPEND_RAW_TABLE_SQL = _with(RAW_CTE, VALIDATED_LINES_CTE) + f"""SELECT * FROM raw
UNION ALL
SELECT {_RAW_SELECT} FROM good_lines"""

REPLACE_RAW_TABLE_SQL = _with(VALIDATED_LINES_CTE) + f"SELECT {_RAW_SELECT} FROM good_lines"

INCREMENTAL_CTE = f"""keyed AS (
  SELECT "event" AS event_type, "on" AS entity_type, {_ts('"at"')} AS updated_at, organization_id,
         data.id AS entity_id, data.location.lat AS lat, data.location.lng AS lng,
         {_ts('data."start"')} AS operating_period_start, {_ts('data.finish')} AS operating_period_finish,
         source_key
  FROM fleet_events
),
ranked AS (
  SELECT k.*, dense_rank() OVER (ORDER BY s.modified_at NULLS FIRST, k.source_key) AS batch
  FROM keyed k LEFT JOIN (SELECT DISTINCT key, modified_at FROM source_files) s ON k.source_key = s.key
),
seen AS (
  SELECT entity_id, entity_type, min(batch) AS first_batch FROM ranked WHERE entity_id IS NOT NULL
  GROUP BY entity_id, entity_type
),
batch_fact AS (
  SELECT r.*, r.batch AS b
  FROM ranked r JOIN seen e ON r.entity_id = e.entity_id AND e.first_batch <= r.batch
  WHERE r.organization_id IS NOT NULL
),
per_batch AS (SELECT b, count(*) AS n, max(updated_at) AS m FROM batch_fact GROUP BY b),
marks AS (
  SELECT b, coalesce(sum(n) OVER w, 0) AS stored_before, max(m) OVER w AS mark
  FROM per_batch WINDOW w AS (ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
incremental AS (
  SELECT md5(f.entity_id || '-' || coalesce(strftime(f.updated_at, '%Y-%m-%d %H:%M:%S.%f'), '_null_')) AS event_id,
         f.entity_id, f.updated_at, f.organization_id,
         CASE WHEN (f.lat IS NULL) = (f.lng IS NULL)
              THEN md5({_coord('f.lat')} || '-' || {_coord('f.lng')}) END AS location_id,
         f.operating_period_start, f.operating_period_finish, f.event_type
  FROM batch_fact f JOIN marks m ON f.b = m.b
  WHERE m.stored_before = 0 OR f.updated_at > m.mark
)"""

INCREMENTAL_FACT_LOAD_SQL = _with(INCREMENTAL_CTE) + "SELECT * FROM incremental"

RESTORE_DROPPED_FACTS_SQL = _with(*BASE, INCREMENTAL_CTE) + "SELECT * FROM fct EXCEPT ALL SELECT * FROM incremental"

CHECKED_FACT_SQL = _with(*BASE) + """SELECT * FROM fct
WHERE event_id IS NOT NULL AND entity_id IS NOT NULL AND updated_at IS NOT NULL AND location_id IS NOT NULL
  AND event_type IN ('create', 'register', 'deregister', 'update')
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY organization_id DESC, location_id DESC,
  operating_period_start DESC NULLS LAST, operating_period_finish DESC NULLS LAST, event_type DESC) = 1"""

LOAD_GAP_REPORT_SQL = _with(*BASE, INCREMENTAL_CTE) + """, s AS (
  SELECT CAST(updated_at AS DATE) AS "day", count(*) AS staged_rows FROM staged GROUP BY 1
), f AS (
  SELECT CAST(updated_at AS DATE) AS "day", count(*) AS fact_rows FROM fct GROUP BY 1
), i AS (
  SELECT CAST(updated_at AS DATE) AS "day", count(*) AS incremental_rows FROM incremental GROUP BY 1
)
SELECT s."day", s.staged_rows, coalesce(f.fact_rows, 0) AS fact_rows,
       coalesce(i.incremental_rows, 0) AS incremental_rows,
       coalesce(f.fact_rows, 0) - coalesce(i.incremental_rows, 0) AS dropped_rows
FROM s LEFT JOIN f ON s."day" IS NOT DISTINCT FROM f."day" LEFT JOIN i ON s."day" IS NOT DISTINCT FROM i."day\""""


UPDATE_PERIOD_ANSWER_SQL = (
    _with(RAW_CTE.replace("raw AS (", "landed AS (", 1), VALIDATED_LINES_CTE, f"raw AS (SELECT * FROM landed UNION ALL SELECT {_RAW_SELECT} FROM good_lines)", *PERIOD_BASE[1:])
    + """SELECT period_id, organization_id, count(*) AS vehicles, avg(km) AS avg_km
FROM distances GROUP BY period_id, organization_id"""
)

_SPELLED = "translate(trim({0}, ' ' || chr(9) || chr(10) || chr(13)), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

REPAIRED_EVENTS_SQL = f"""WITH {RAW_CTE}, {STAGED_CTE},
numbered AS (SELECT *, row_number() OVER () AS n FROM staged),
spelled AS (
  SELECT * REPLACE ({_SPELLED.format('event_type')} AS event_type, {_SPELLED.format('entity_type')} AS entity_type, {_SPELLED.format('organization_id')} AS organization_id)
  FROM numbered
),
usual AS (
  SELECT entity_id, entity_type FROM spelled WHERE entity_id IS NOT NULL AND entity_type IS NOT NULL
  GROUP BY entity_id, entity_type QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY count(*) DESC, entity_type) = 1
),
repaired AS (
  SELECT s.* REPLACE (
    coalesce(u.entity_type, s.entity_type) AS entity_type,
    CASE WHEN entity_location_updated_at IS NOT NULL AND (updated_at IS NULL OR abs(epoch_us(updated_at) - epoch_us(entity_location_updated_at)) > 86400000000)
      THEN entity_location_updated_at ELSE updated_at END AS updated_at,
    CASE WHEN entity_location_lng IS NOT NULL AND NOT (entity_location_lat = 0 AND entity_location_lng = 0) THEN entity_location_lat END AS entity_location_lat,
    CASE WHEN entity_location_lat IS NOT NULL AND NOT (entity_location_lat = 0 AND entity_location_lng = 0) THEN entity_location_lng END AS entity_location_lng)
  FROM spelled s LEFT JOIN usual u ON s.entity_id = u.entity_id
)
SELECT r.* EXCLUDE (n), list_filter([
  {", ".join(f"CASE WHEN r.{c} IS DISTINCT FROM o.{c} THEN '{c}' END" for c in ("entity_location_lat", "entity_location_lng", "entity_type", "event_type", "organization_id", "updated_at"))}
], lambda c: c IS NOT NULL) AS repairs
FROM repaired r JOIN numbered o USING (n)"""
