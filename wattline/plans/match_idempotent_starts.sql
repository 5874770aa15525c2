-- Starts with a key, matched to the caller's latest active session holding that key in its tariff snapshot.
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
), live AS (
  SELECT id, user_id, start_time,
         CASE WHEN coalesce(json_valid(tariff_snapshot), false) AND json_type(tariff_snapshot) = 'OBJECT'
                   AND json_type(tariff_snapshot, '$.idempotency_key') = 'VARCHAR'
              THEN json_extract_string(tariff_snapshot, '$.idempotency_key') END AS k
  FROM sessions WHERE status = 'active'
), best AS (
  SELECT user_id, k, arg_max(id, (start_time IS NOT NULL, start_time, id)) AS sid FROM live
  WHERE k IS NOT NULL GROUP BY user_id, k
)
SELECT s.req_id, b.sid AS session_id FROM calls s LEFT JOIN best b ON b.user_id = s.user_id AND b.k = s.idem
WHERE s.idem IS NOT NULL AND s.idem <> ''
