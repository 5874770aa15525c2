-- Child rows whose non-NULL foreign key names no parent.
SELECT 'refresh_tokens' AS table_name, id AS row_id, 'user_id' AS column_name, user_id AS missing_id
  FROM refresh_tokens WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users)
UNION ALL SELECT 'vehicles', id, 'user_id', user_id FROM vehicles
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users)
UNION ALL SELECT 'connectors', id, 'station_id', station_id FROM connectors
  WHERE station_id IS NOT NULL AND station_id NOT IN (SELECT id FROM stations)
UNION ALL SELECT 'bookings', id, 'user_id', user_id FROM bookings
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users)
UNION ALL SELECT 'bookings', id, 'vehicle_id', vehicle_id FROM bookings
  WHERE vehicle_id IS NOT NULL AND vehicle_id NOT IN (SELECT id FROM vehicles)
UNION ALL SELECT 'bookings', id, 'station_id', station_id FROM bookings
  WHERE station_id IS NOT NULL AND station_id NOT IN (SELECT id FROM stations)
UNION ALL SELECT 'bookings', id, 'connector_id', connector_id FROM bookings
  WHERE connector_id IS NOT NULL AND connector_id NOT IN (SELECT id FROM connectors)
UNION ALL SELECT 'sessions', id, 'user_id', user_id FROM sessions
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users)
UNION ALL SELECT 'sessions', id, 'vehicle_id', vehicle_id FROM sessions
  WHERE vehicle_id IS NOT NULL AND vehicle_id NOT IN (SELECT id FROM vehicles)
UNION ALL SELECT 'sessions', id, 'station_id', station_id FROM sessions
  WHERE station_id IS NOT NULL AND station_id NOT IN (SELECT id FROM stations)
UNION ALL SELECT 'sessions', id, 'connector_id', connector_id FROM sessions
  WHERE connector_id IS NOT NULL AND connector_id NOT IN (SELECT id FROM connectors)
UNION ALL SELECT 'sessions', id, 'booking_id', booking_id FROM sessions
  WHERE booking_id IS NOT NULL AND booking_id NOT IN (SELECT id FROM bookings)
UNION ALL SELECT 'invoices', id, 'user_id', user_id FROM invoices
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users)
UNION ALL SELECT 'invoices', id, 'session_id', session_id FROM invoices
  WHERE session_id IS NOT NULL AND session_id NOT IN (SELECT id FROM sessions)
UNION ALL SELECT 'payments', id, 'invoice_id', invoice_id FROM payments
  WHERE invoice_id IS NOT NULL AND invoice_id NOT IN (SELECT id FROM invoices)
UNION ALL SELECT 'payments', id, 'user_id', user_id FROM payments
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users)
UNION ALL SELECT 'home_banners', id, 'created_by', created_by FROM home_banners
  WHERE created_by IS NOT NULL AND created_by NOT IN (SELECT id FROM users)
