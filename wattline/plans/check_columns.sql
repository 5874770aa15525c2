-- Required values that are NULL and strings longer, in characters, than their declared limit.
SELECT 'users' AS table_name, id AS row_id, 'email' AS column_name, 'not_null' AS rule FROM users WHERE email IS NULL
UNION ALL SELECT 'users' AS table_name, id AS row_id, 'password_hash' AS column_name, 'not_null' AS rule FROM users WHERE password_hash IS NULL
UNION ALL SELECT 'stations' AS table_name, id AS row_id, 'name' AS column_name, 'not_null' AS rule FROM stations WHERE name IS NULL
UNION ALL SELECT 'connectors' AS table_name, id AS row_id, 'station_id' AS column_name, 'not_null' AS rule FROM connectors WHERE station_id IS NULL
UNION ALL SELECT 'users', id, 'email', 'too_long' FROM users WHERE length(email) > 255
UNION ALL SELECT 'users', id, 'password_hash', 'too_long' FROM users WHERE length(password_hash) > 255
UNION ALL SELECT 'users', id, 'name', 'too_long' FROM users WHERE length(name) > 255
UNION ALL SELECT 'users', id, 'phone', 'too_long' FROM users WHERE length(phone) > 50
UNION ALL SELECT 'users', id, 'role', 'too_long' FROM users WHERE length(role) > 50
UNION ALL SELECT 'stations', id, 'name', 'too_long' FROM stations WHERE length(name) > 255
UNION ALL SELECT 'stations', id, 'operator_name', 'too_long' FROM stations WHERE length(operator_name) > 255
UNION ALL SELECT 'stations', id, 'status', 'too_long' FROM stations WHERE length(status) > 50
UNION ALL SELECT 'connectors', id, 'name', 'too_long' FROM connectors WHERE length(name) > 100
UNION ALL SELECT 'connectors', id, 'connector_type', 'too_long' FROM connectors WHERE length(connector_type) > 50
UNION ALL SELECT 'connectors', id, 'status', 'too_long' FROM connectors WHERE length(status) > 50
UNION ALL SELECT 'connectors', id, 'power_type', 'too_long' FROM connectors WHERE length(power_type) > 20
UNION ALL SELECT 'vehicles', id, 'make', 'too_long' FROM vehicles WHERE length(make) > 100
UNION ALL SELECT 'vehicles', id, 'model', 'too_long' FROM vehicles WHERE length(model) > 100
UNION ALL SELECT 'vehicles', id, 'connector_type', 'too_long' FROM vehicles WHERE length(connector_type) > 50
UNION ALL SELECT 'vehicles', id, 'license_plate', 'too_long' FROM vehicles WHERE length(license_plate) > 50
