-- Active stations within 25 km of (34.0522, -118.2437), nearest first (law of cosines, clamped).
WITH d AS (
  SELECT id, name, 6371.0 * acos(greatest(-1.0, least(1.0,
           sin(radians(34.0522)) * sin(radians(latitude::DOUBLE))
         + cos(radians(34.0522)) * cos(radians(latitude::DOUBLE))
           * cos(radians(longitude::DOUBLE) - radians(-118.2437))))) AS distance_km
  FROM stations WHERE status = 'active' AND latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT id, name, distance_km, rank FROM (
  SELECT *, row_number() OVER (ORDER BY distance_km, id)::INT AS rank FROM d WHERE distance_km < 25.0)
WHERE rank <= 50
