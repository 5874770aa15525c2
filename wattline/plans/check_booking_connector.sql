-- Each booking call's connector: unknown, at another station, offline or in maintenance (exact statuses).
WITH calls AS (
  SELECT req_id, any_value(body) AS raw FROM api_requests WHERE route = 'POST /api/bookings' GROUP BY req_id
), readable AS (
  SELECT req_id, CASE WHEN coalesce(json_valid(raw), false) AND json_type(raw) = 'OBJECT' THEN raw END AS body FROM calls
), reqs AS (
  SELECT req_id,
         CASE WHEN json_type(body, '$.connector_id') IN ('BIGINT', 'UBIGINT') THEN json_extract(body, '$.connector_id')::BIGINT END AS connector_id,
         CASE WHEN json_type(body, '$.station_id') IN ('BIGINT', 'UBIGINT') THEN json_extract(body, '$.station_id')::BIGINT END AS station_id
  FROM readable
)
SELECT r.req_id, r.connector_id,
       CASE WHEN c.id IS NULL THEN 'connector_not_found'
            WHEN r.station_id IS NULL OR c.station_id <> r.station_id THEN 'wrong_station'
            WHEN c.status = 'offline' THEN 'connector_offline'
            WHEN c.status = 'maintenance' THEN 'connector_maintenance' END AS reason
FROM reqs r LEFT JOIN connectors c ON c.id = r.connector_id
