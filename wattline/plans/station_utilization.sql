-- Minutes charged by completed sessions and booked by confirmed bookings per station and day.
WITH spans AS (
  SELECT station_id, start_time AS s, end_time AS e, 'session' AS what FROM sessions
  WHERE status = 'completed' AND start_time IS NOT NULL AND end_time IS NOT NULL AND end_time > start_time
  UNION ALL
  SELECT station_id, start_time, end_time, 'booking' FROM bookings
  WHERE status = 'confirmed' AND start_time IS NOT NULL AND end_time IS NOT NULL AND end_time > start_time
), days AS (
  SELECT station_id, what, s, e, unnest(generate_series(CAST(s AS DATE), CAST(e AS DATE), INTERVAL 1 DAY))::DATE AS day
  FROM spans
), mins AS (
  SELECT station_id, day, what,
         (epoch_us(least(e, day + INTERVAL 1 DAY)) - epoch_us(greatest(s, day::TIMESTAMP))) / 60000000.0 AS m
  FROM days
), agg AS (
  SELECT station_id, day, sum(CASE WHEN what = 'session' THEN m END) AS sm, sum(CASE WHEN what = 'booking' THEN m END) AS bm
  FROM mins WHERE m > 0 GROUP BY station_id, day
), plugs AS (SELECT station_id, count(*) AS n FROM connectors GROUP BY station_id)
SELECT a.station_id, a.day, coalesce(p.n, 0)::BIGINT AS connectors, coalesce(a.sm, 0.0) AS session_minutes,
       coalesce(a.bm, 0.0) AS booked_minutes,
       CASE WHEN coalesce(p.n, 0) > 0 THEN coalesce(a.sm, 0.0) / (p.n * 1440.0) END AS session_share,
       CASE WHEN coalesce(p.n, 0) > 0 THEN coalesce(a.bm, 0.0) / (p.n * 1440.0) END AS booked_share
FROM agg a LEFT JOIN plugs p ON p.station_id = a.station_id
WHERE a.station_id IN (SELECT id FROM stations)
