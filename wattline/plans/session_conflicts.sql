-- Booking calls with a valid window whose connector has an active session reaching into it (closed intervals).
WITH calls AS (
  SELECT req_id, any_value(body) AS raw FROM api_requests WHERE route = 'POST /api/bookings' GROUP BY req_id
), readable AS (
  SELECT req_id, CASE WHEN coalesce(json_valid(raw), false) AND json_type(raw) = 'OBJECT' THEN raw END AS body FROM calls
), w AS (
  SELECT req_id,
         CASE WHEN json_type(body, '$.connector_id') IN ('BIGINT', 'UBIGINT') THEN json_extract(body, '$.connector_id')::BIGINT END AS connector_id,
         CASE WHEN json_type(body, '$.start_time') = 'VARCHAR'
              THEN TRY_CAST(json_extract_string(body, '$.start_time') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS s,
         CASE WHEN json_type(body, '$.end_time') = 'VARCHAR'
              THEN TRY_CAST(json_extract_string(body, '$.end_time') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS e
  FROM readable
), valid AS (
  SELECT * FROM w WHERE s IS NOT NULL AND e IS NOT NULL AND e > s AND e <= s + INTERVAL 24 HOUR
)
SELECT v.req_id, EXISTS (
  SELECT 1 FROM sessions x WHERE x.connector_id = v.connector_id AND x.status = 'active'
    AND x.start_time <= v.e AND (x.end_time IS NULL OR x.end_time >= v.s)) AS active_session
FROM valid v
