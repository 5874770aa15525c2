-- A ledger row for each login whose email names an account exactly, with the token digest and a 30-day expiry.
WITH calls AS (
  SELECT req_id, any_value(req_ts) AS req_ts, any_value(body) AS raw FROM api_requests
  WHERE route = 'POST /api/auth/login' GROUP BY req_id
), readable AS (
  SELECT *, CASE WHEN coalesce(json_valid(raw), false) AND json_type(raw) = 'OBJECT' THEN raw END AS body FROM calls
), logins AS (
  SELECT req_id, req_ts, json_extract_string(body, '$.email') AS email,
         json_extract_string(body, '$.refresh_token') AS token FROM readable
  WHERE json_type(body, '$.refresh_token') = 'VARCHAR' AND json_type(body, '$.email') = 'VARCHAR'
)
SELECT l.req_id, u.id AS user_id, sha256(l.token) AS token_hash, l.req_ts + INTERVAL 30 DAY AS expires_at
FROM logins l JOIN users u ON u.email = l.email
