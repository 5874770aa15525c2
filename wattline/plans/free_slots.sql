WITH bounds AS (SELECT TIMESTAMP '2025-04-07' AS lo, TIMESTAMP '2025-04-21' AS hi),
usable AS (
    SELECT DISTINCT id, station_id FROM connectors WHERE coalesce(status, '') NOT IN ('offline', 'maintenance')),
spans AS (
    SELECT connector_id, start_time AS s, end_time AS e FROM bookings
    WHERE status IN ('pending', 'confirmed', 'in_progress') AND end_time IS NOT NULL
    UNION ALL
    SELECT connector_id, start_time, coalesce(end_time, TIMESTAMP '9999-01-01') FROM sessions WHERE status = 'active'),
taken AS (SELECT connector_id, least(s, e) AS s, greatest(s, e) AS e FROM spans WHERE s IS NOT NULL),
-- a free window begins at the range start or where something taken ends, and ends at the next instant that is taken
begins AS (
    SELECT id, station_id, lo AS b FROM usable, bounds
    UNION
    SELECT u.id, u.station_id, t.e FROM usable u JOIN taken t ON t.connector_id = u.id, bounds WHERE t.e >= lo AND t.e < hi),
windows AS (
    SELECT id, station_id, b, coalesce(
        (SELECT min(greatest(t.s, b)) FROM taken t
         WHERE t.connector_id = id AND (t.s > b OR (t.s <= b AND t.e > b))), hi) AS until, hi
    FROM begins, bounds)
SELECT id AS connector_id, station_id, b AS free_from, least(until, hi) AS free_to FROM windows WHERE least(until, hi) > b
