-- Each user's most recently created vehicle; NULL created_at counts as latest, ties by higher id.
SELECT user_id, id AS vehicle_id FROM (
  SELECT user_id, id, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC NULLS FIRST, id DESC) AS r
  FROM vehicles) WHERE r = 1
