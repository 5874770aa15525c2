-- Each administrative call's caller: unknown, not exactly admin or superadmin, or allowed.
WITH calls AS (
  SELECT req_id, any_value(user_id) AS user_id FROM api_requests
  WHERE starts_with(route, 'POST /api/admin/') OR starts_with(route, 'PATCH /api/admin/') GROUP BY req_id
)
SELECT c.req_id, c.user_id,
       CASE WHEN u.id IS NULL THEN 'unknown_user'
            WHEN u.role IS NULL OR u.role NOT IN ('admin', 'superadmin') THEN 'forbidden' END AS reason
FROM calls c LEFT JOIN users u ON u.id = c.user_id
