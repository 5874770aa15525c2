SELECT DISTINCT 'connector' AS entity, id, status AS old_status, CASE status WHEN 'in_use' THEN 'available' ELSE 'in_use' END AS new_status,
    NULL::DECIMAL(10, 2) AS amount, NULL::DECIMAL(10, 2) AS tax_amount, NULL::DECIMAL(10, 2) AS total_amount, NULL::DATE AS due_date
FROM connectors c
WHERE (status = 'in_use' AND NOT EXISTS (SELECT 1 FROM sessions s WHERE s.connector_id = c.id AND s.status = 'active'))
   OR (status = 'available' AND EXISTS (SELECT 1 FROM sessions s WHERE s.connector_id = c.id AND s.status = 'active'))
UNION ALL
SELECT DISTINCT 'booking', id, status, fixed, NULL, NULL, NULL, NULL
FROM (SELECT b.id, b.status, CASE
          WHEN EXISTS (SELECT 1 FROM sessions s WHERE s.booking_id = b.id AND s.status = 'active') THEN 'in_progress'
          WHEN EXISTS (SELECT 1 FROM sessions s WHERE s.booking_id = b.id AND s.status = 'completed') THEN 'completed' END AS fixed
      FROM bookings b WHERE b.status IN ('pending', 'confirmed', 'in_progress'))
WHERE fixed <> status
UNION ALL
SELECT DISTINCT 'session', id, NULL, NULL, cost, round(cost * 0.10, 2), round(cost * 1.10, 2), end_time::DATE + 30
FROM sessions s
WHERE status = 'completed' AND cost IS NOT NULL AND end_time IS NOT NULL AND NOT EXISTS (SELECT 1 FROM invoices i WHERE i.session_id = s.id)
