-- Values held by more than one row: every table's id, and users.email.
SELECT 'users' AS table_name, 'email' AS column_name, email AS value, count(*)::BIGINT AS copies FROM users
  WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
UNION ALL SELECT 'users', 'id', id::VARCHAR, count(*) FROM users WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'refresh_tokens', 'id', id::VARCHAR, count(*) FROM refresh_tokens GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'vehicles', 'id', id::VARCHAR, count(*) FROM vehicles GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'stations', 'id', id::VARCHAR, count(*) FROM stations GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'connectors', 'id', id::VARCHAR, count(*) FROM connectors GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'bookings', 'id', id::VARCHAR, count(*) FROM bookings GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'sessions', 'id', id::VARCHAR, count(*) FROM sessions GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'invoices', 'id', id::VARCHAR, count(*) FROM invoices GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'payments', 'id', id::VARCHAR, count(*) FROM payments GROUP BY id HAVING count(*) > 1
