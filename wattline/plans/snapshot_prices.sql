-- Prices and power of the connector that each booking and start call names, with the key that starts carry.
WITH calls AS (
  SELECT req_id, any_value(req_ts) AS req_ts, any_value(route) AS route, any_value(body) AS raw, max(idempotency_key) AS key
  FROM api_requests WHERE route IN ('POST /api/bookings', 'POST /api/sessions/start') GROUP BY req_id
), readable AS (
  SELECT *, CASE WHEN coalesce(json_valid(raw), false) AND json_type(raw) = 'OBJECT' THEN raw END AS body FROM calls
), named AS (
  SELECT *, CASE WHEN json_type(body, '$.connector_id') IN ('BIGINT', 'UBIGINT')
                 THEN json_extract(body, '$.connector_id')::BIGINT END AS connector_id
  FROM readable
)
SELECT n.req_id, coalesce(c.price_per_kwh, 0)::DECIMAL(10, 4) AS price_per_kwh,
       coalesce(c.price_per_minute, 0)::DECIMAL(10, 4) AS price_per_minute,
       coalesce(c.max_power_kw, 0)::DECIMAL(10, 2) AS max_power_kw, n.req_ts AS captured_at,
       CASE WHEN n.route = 'POST /api/sessions/start' THEN n.key END AS idempotency_key
FROM named n JOIN connectors c ON c.id = n.connector_id
