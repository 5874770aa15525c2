-- Banners live at 2025-04-07 00:00:00.
SELECT id, title, priority, target_role, target_city, target_state FROM home_banners
WHERE coalesce(is_active, false)
  AND (start_at IS NULL OR start_at <= TIMESTAMP '2025-04-07 00:00:00')
  AND (end_at IS NULL OR TIMESTAMP '2025-04-07 00:00:00' <= end_at)
