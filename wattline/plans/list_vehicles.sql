-- Vehicles per user: default first (NULL before true), newest first (NULL first), then id descending.
SELECT id, user_id, is_default,
       row_number() OVER (PARTITION BY user_id ORDER BY is_default DESC NULLS FIRST, created_at DESC NULLS FIRST,
                          id DESC)::INT AS position
FROM vehicles
