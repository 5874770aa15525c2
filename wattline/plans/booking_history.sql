-- Bookings with station and connector details, latest start first per user.
SELECT b.id, b.user_id, b.status, b.start_time, s.name AS station_name, s.address AS station_address,
       c.name AS connector_name, c.connector_type, c.power_type, c.max_power_kw,
       row_number() OVER (PARTITION BY b.user_id ORDER BY b.start_time DESC NULLS FIRST, b.id DESC)::INT AS position
FROM bookings b JOIN stations s ON s.id = b.station_id JOIN connectors c ON c.id = b.connector_id
