-- Refresh and logout calls: the presented token's ledger rows for that user, unknown, revoked, expired or valid.
WITH calls AS (
  SELECT req_id, any_value(req_ts) AS req_ts, any_value(user_id) AS user_id, any_value(body) AS raw FROM api_requests
  WHERE route IN ('POST /api/auth/refresh', 'POST /api/auth/logout') GROUP BY req_id
), readable AS (
  SELECT *, CASE WHEN coalesce(json_valid(raw), false) AND json_type(raw) = 'OBJECT' THEN raw END AS body FROM calls
), reqs AS (
  SELECT req_id, req_ts, user_id,
         CASE WHEN json_type(body, '$.refresh_token') = 'VARCHAR' THEN sha256(json_extract_string(body, '$.refresh_token')) END AS digest
  FROM readable
), m AS (
  SELECT r.req_id, count(t.id) AS n, count(CASE WHEN t.revoked_at IS NULL THEN 1 END) AS live,
         max(CASE WHEN t.revoked_at IS NULL THEN t.expires_at END) AS live_until, any_value(r.req_ts) AS req_ts,
         any_value(r.user_id) AS user_id
  FROM reqs r LEFT JOIN refresh_tokens t ON t.user_id = r.user_id AND t.token_hash = r.digest
  GROUP BY r.req_id
)
SELECT req_id, user_id,
       CASE WHEN n = 0 THEN 'token_unknown' WHEN live = 0 THEN 'token_revoked'
            WHEN live_until < req_ts THEN 'token_expired' END AS reason
FROM m
