-- Active sessions with station and connector details, ranked within each user.
SELECT x.id, x.user_id, x.start_time, s.name AS station_name, c.name AS connector_name,
       row_number() OVER (PARTITION BY x.user_id ORDER BY x.start_time DESC NULLS FIRST, x.id DESC)::INT AS position
FROM sessions x JOIN stations s ON s.id = x.station_id JOIN connectors c ON c.id = x.connector_id
WHERE x.status = 'active'
