-- Connectors ranked by id within their station.
SELECT station_id, id, status, row_number() OVER (PARTITION BY station_id ORDER BY id)::INT AS position FROM connectors
