-- Nearby-search calls checked in order: body, latitude, longitude, radius (200 km only on the strict route), limit.
WITH calls AS (
  SELECT req_id, any_value(route) AS route, any_value(body) AS raw FROM api_requests
  WHERE route IN ('GET /api/stations/nearby', 'GET /api/stations/nearby/{lat}/{lng}') GROUP BY req_id
), readable AS (
  SELECT req_id, route, coalesce(json_valid(raw), false) AS valid,
         CASE WHEN coalesce(json_valid(raw), false) THEN raw ELSE '{}' END AS body FROM calls
), typed AS (
  SELECT req_id, route = 'GET /api/stations/nearby' AS strict,
         valid AND json_type(body) = 'OBJECT' AS ok,
         CASE WHEN json_type(body, '$.lat') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract(body, '$.lat')::DOUBLE END AS lat,
         CASE WHEN json_type(body, '$.lng') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract(body, '$.lng')::DOUBLE END AS lng,
         CASE WHEN json_type(body, '$.radius_km') IS NULL THEN 25.0
              WHEN json_type(body, '$.radius_km') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN json_extract(body, '$.radius_km')::DOUBLE END AS radius_km,
         CASE WHEN route <> 'GET /api/stations/nearby' THEN 50
              WHEN json_type(body, '$.limit') IS NULL THEN 50
              WHEN json_type(body, '$.limit') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract(body, '$.limit') AS INTEGER) END AS k
  FROM readable
)
SELECT req_id, CASE WHEN ok THEN lat END AS lat, CASE WHEN ok THEN lng END AS lng,
       CASE WHEN ok THEN radius_km END AS radius_km, CASE WHEN ok THEN k END AS k,
       CASE WHEN NOT ok OR lat IS NULL OR lng IS NULL THEN 'bad_request'
            WHEN lat NOT BETWEEN -90 AND 90 THEN 'bad_latitude'
            WHEN lng NOT BETWEEN -180 AND 180 THEN 'bad_longitude'
            WHEN radius_km IS NULL OR radius_km <= 0 OR (strict AND radius_km > 200) THEN 'bad_radius'
            WHEN k IS NULL OR k NOT BETWEEN 1 AND 200 THEN 'bad_limit' END AS reason
FROM typed
