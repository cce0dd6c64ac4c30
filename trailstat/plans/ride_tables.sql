-- Ride and power tables stated in portable DuckDB SQL over the landed tables activities,
-- effort_details and segments. Each block between "-- name:" markers is one table; later
-- blocks may refer to earlier ones by name.

-- name: cur_act
SELECT * EXCLUDE (rn)
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn FROM activities) a
WHERE rn = 1

-- name: cur_det
SELECT * EXCLUDE (rn)
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn FROM effort_details) d
WHERE rn = 1

-- name: seg
SELECT DISTINCT id, average_grade FROM segments

-- name: listed
SELECT activity_id, effort_id, arg_min(dist, pos) AS dist
FROM (SELECT id AS activity_id, unnest(segment_efforts).id AS effort_id,
             unnest(segment_efforts).distance AS dist,
             generate_subscripts(segment_efforts, 1) AS pos
      FROM cur_act) x
GROUP BY activity_id, effort_id

-- name: efforts
SELECT l.activity_id, l.effort_id, d.segment_id, d.start_index, d.end_index, l.dist,
       s.average_grade AS avg_grade,
       CAST(regexp_replace(d.start_date_local, 'Z$', '') AS TIMESTAMP) AS date,
       CASE WHEN isnan(d.average_watts) THEN NULL ELSE d.average_watts END AS avg_power,
       d.elapsed_time AS duration_s
FROM listed l JOIN cur_det d ON l.effort_id = d.id JOIN seg s ON d.segment_id = s.id

-- name: rides
SELECT * FROM cur_act WHERE type = 'Ride' AND name IS DISTINCT FROM 'Gravel'

-- name: ride_efforts
SELECT e.* FROM efforts e WHERE e.activity_id IN (SELECT id FROM rides)

-- name: summaries
SELECT id AS activity_id, name,
       CAST(regexp_replace(start_date_local, 'Z$', '') AS TIMESTAMP) AS date,
       distance / 1000.0 AS dist_km, total_elevation_gain AS elevation_m,
       moving_time AS moving_time_s, average_speed * 3.6 AS speed_kmh, average_watts AS power_w
FROM rides

-- name: analysis
SELECT *, CASE WHEN duration_s < 120 THEN 'anaerobic' ELSE 'aerobic' END AS category
FROM ride_efforts
WHERE avg_grade > -5 AND avg_grade < 25
  AND (coalesce(avg_grade < 7, false) OR coalesce(avg_power > 100, false))

-- name: bucketed
SELECT *, CAST(round_even(avg_grade, 0) AS INTEGER) AS grade_bucket
FROM analysis WHERE avg_power IS NOT NULL

-- name: owners
SELECT e.*, a.athlete_id FROM bucketed e JOIN cur_act a ON e.activity_id = a.id

-- name: best
SELECT category, avg_grade, max(avg_power) AS best_power FROM analysis GROUP BY category, avg_grade

-- name: versions
SELECT DISTINCT ON (id, fetched_at) * FROM activities
WHERE type = 'Ride' AND name IS DISTINCT FROM 'Gravel'

-- name: vlisted
SELECT activity_id, fetched_at, effort_id, arg_min(dist, pos) AS dist
FROM (SELECT id AS activity_id, fetched_at, unnest(segment_efforts).id AS effort_id,
             unnest(segment_efforts).distance AS dist,
             generate_subscripts(segment_efforts, 1) AS pos
      FROM versions) x
GROUP BY activity_id, fetched_at, effort_id

-- name: upsert
SELECT activity_id, effort_id, segment_id, start_index, end_index, dist, avg_grade, date, avg_power, duration_s
FROM (SELECT l.activity_id, l.fetched_at, l.effort_id, d.segment_id, d.start_index, d.end_index, l.dist,
             s.average_grade AS avg_grade,
             CAST(regexp_replace(d.start_date_local, 'Z$', '') AS TIMESTAMP) AS date,
             CASE WHEN isnan(d.average_watts) THEN NULL ELSE d.average_watts END AS avg_power,
             d.elapsed_time AS duration_s,
             max(l.fetched_at) OVER (PARTITION BY l.activity_id) AS newest
      FROM vlisted l JOIN cur_det d ON l.effort_id = d.id JOIN seg s ON d.segment_id = s.id) v
WHERE fetched_at = newest
