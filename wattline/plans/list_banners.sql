-- The 50 banners with the highest priority (NULL first), then the highest id.
SELECT id, priority, is_active, position FROM (
  SELECT id, priority, is_active,
         row_number() OVER (ORDER BY priority DESC NULLS FIRST, id DESC)::INT AS position FROM home_banners)
WHERE position <= 50
