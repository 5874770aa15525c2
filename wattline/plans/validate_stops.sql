-- Stop calls checked in order: energy in [0, 200], the caller's session, and that session still active.
WITH calls AS (
  SELECT req_id, any_value(user_id) AS user_id, any_value(path_id) AS session_id, any_value(body) AS raw
  FROM api_requests WHERE route = 'POST /api/sessions/{session_id}/stop' GROUP BY req_id
), readable AS (
  SELECT *, CASE WHEN coalesce(json_valid(raw), false) AND json_type(raw) = 'OBJECT' THEN raw END AS body FROM calls
), reqs AS (
  SELECT req_id, user_id, session_id,
         CASE WHEN json_type(body, '$.energy_kwh') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
              THEN json_extract(body, '$.energy_kwh')::DOUBLE END AS energy_kwh
  FROM readable
)
SELECT r.req_id, r.session_id, r.energy_kwh,
       CASE WHEN r.energy_kwh IS NULL OR isnan(r.energy_kwh) OR r.energy_kwh < 0 OR r.energy_kwh > 200 THEN 'bad_energy'
            WHEN s.id IS NULL THEN 'not_found'
            WHEN s.status IS DISTINCT FROM 'active' THEN 'session_not_active' END AS reason
FROM reqs r LEFT JOIN sessions s ON s.id = r.session_id AND s.user_id = r.user_id
