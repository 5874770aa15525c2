-- A page of capable active stations per station-list call, by name (NULL last) then id.
WITH calls AS (
  SELECT req_id, any_value(body) AS raw FROM api_requests WHERE route = 'GET /api/stations' GROUP BY req_id
), readable AS (
  SELECT req_id, CASE WHEN coalesce(json_valid(raw), false) THEN raw END AS body FROM calls
), reqs AS (
  SELECT req_id,
         nullif(CASE WHEN json_type(body, '$.connector_type') = 'VARCHAR' THEN json_extract_string(body, '$.connector_type') END, '') AS ct,
         nullif(CASE WHEN json_type(body, '$.power_type') = 'VARCHAR' THEN json_extract_string(body, '$.power_type') END, '') AS pt,
         CASE WHEN json_type(body, '$.limit') IS NULL THEN 50
              WHEN json_type(body, '$.limit') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(body, '$.limit') AS INTEGER) END AS lim,
         CASE WHEN json_type(body, '$.offset') IS NULL THEN 0
              WHEN json_type(body, '$.offset') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(body, '$.offset') AS INTEGER) END AS off
  FROM readable WHERE body IS NOT NULL AND json_type(body) = 'OBJECT'
), valid AS (SELECT * FROM reqs WHERE lim BETWEEN 1 AND 200 AND off >= 0),
ranked AS (
  SELECT r.req_id, r.lim, r.off, s.id AS station_id,
         row_number() OVER (PARTITION BY r.req_id ORDER BY s.name ASC NULLS LAST, s.id) AS rk
  FROM valid r JOIN stations s ON s.status = 'active'
   AND (r.ct IS NULL OR EXISTS (SELECT 1 FROM connectors c WHERE c.station_id = s.id AND c.connector_type = r.ct))
   AND (r.pt IS NULL OR EXISTS (SELECT 1 FROM connectors c WHERE c.station_id = s.id AND c.power_type = r.pt))
)
SELECT req_id, station_id, (rk - off)::INT AS position FROM ranked WHERE rk > off AND rk <= off + lim
