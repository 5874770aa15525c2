-- Ledger rows after logouts: an unrevoked row presented by its user gets the earliest logout time.
WITH calls AS (
  SELECT req_id, any_value(req_ts) AS req_ts, any_value(user_id) AS user_id, any_value(body) AS raw FROM api_requests
  WHERE route = 'POST /api/auth/logout' GROUP BY req_id
), readable AS (
  SELECT *, CASE WHEN coalesce(json_valid(raw), false) AND json_type(raw) = 'OBJECT' THEN raw END AS body FROM calls
), firsts AS (
  SELECT user_id, sha256(json_extract_string(body, '$.refresh_token')) AS digest, min(req_ts) AS at FROM readable
  WHERE json_type(body, '$.refresh_token') = 'VARCHAR' GROUP BY 1, 2
)
SELECT t.id, coalesce(t.revoked_at, f.at) AS revoked_at
FROM refresh_tokens t LEFT JOIN firsts f ON f.user_id = t.user_id AND f.digest = t.token_hash
