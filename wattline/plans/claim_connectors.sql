-- The first start in request order for each available connector wins it.
WITH calls AS (
  SELECT req_id, any_value(req_ts) AS req_ts, any_value(user_id) AS user_id, any_value(idempotency_key) AS idem,
         any_value(body) AS raw
  FROM api_requests WHERE route = 'POST /api/sessions/start' GROUP BY req_id
), readable AS (
  SELECT *, CASE WHEN coalesce(json_valid(raw), false) AND json_type(raw) = 'OBJECT' THEN raw END AS body FROM calls
), starts AS (
  SELECT req_id, req_ts, user_id, idem,
         CASE WHEN json_type(body, '$.connector_id') IN ('BIGINT', 'UBIGINT') THEN json_extract(body, '$.connector_id')::BIGINT END AS connector_id,
         CASE WHEN json_type(body, '$.booking_id') IN ('BIGINT', 'UBIGINT') THEN json_extract(body, '$.booking_id')::BIGINT END AS booking_id
  FROM readable
), ok AS (SELECT * FROM starts WHERE connector_id IS NOT NULL),
first AS (
  SELECT o.connector_id, arg_min(o.req_id, (o.req_ts, o.req_id)) AS winner FROM ok o
  JOIN connectors c ON c.id = o.connector_id AND c.status = 'available' GROUP BY o.connector_id
)
SELECT o.req_id, o.connector_id, c.station_id,
       CASE WHEN f.winner IS NULL OR f.winner <> o.req_id THEN 'connector_unavailable' END AS reason
FROM ok o LEFT JOIN connectors c ON c.id = o.connector_id LEFT JOIN first f ON f.connector_id = o.connector_id
