-- Active stations with some CCS2 connector and some DC connector (maybe different ones).
SELECT s.id, s.name FROM stations s
WHERE s.status = 'active'
  AND EXISTS (SELECT 1 FROM connectors c WHERE c.station_id = s.id AND c.connector_type = 'CCS2')
  AND EXISTS (SELECT 1 FROM connectors c WHERE c.station_id = s.id AND c.power_type = 'DC')
