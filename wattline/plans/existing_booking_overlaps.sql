-- Overlapping pairs of blocking bookings on one connector (half-open windows).
WITH b AS (SELECT id, connector_id, start_time, end_time FROM bookings
           WHERE status IN ('pending', 'confirmed', 'in_progress') AND connector_id IS NOT NULL
             AND start_time IS NOT NULL AND end_time IS NOT NULL)
SELECT a.connector_id, a.id AS first_id, c.id AS second_id,
       (epoch_us(least(a.end_time, c.end_time)) - epoch_us(greatest(a.start_time, c.start_time))) / 60000000.0
         AS overlap_minutes
FROM b a JOIN b c ON a.connector_id = c.connector_id AND a.id < c.id
 AND a.end_time > c.start_time AND a.start_time < c.end_time
