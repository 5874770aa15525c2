-- One row per user: completed-session usage and pending invoices, zeros when idle.
WITH u AS (
  SELECT user_id, count(*) AS n, sum(energy_kwh) AS e, sum(cost) AS c
  FROM sessions WHERE status = 'completed' GROUP BY user_id
), p AS (
  SELECT user_id, count(*) AS n, sum(total_amount) AS t
  FROM invoices WHERE status = 'pending' GROUP BY user_id
)
SELECT users.id AS user_id,
       coalesce(u.n, 0)::BIGINT AS total_sessions,
       coalesce(u.e, 0)::DECIMAL(20,3) AS total_energy,
       coalesce(u.c, 0)::DECIMAL(20,2) AS total_spent,
       coalesce(p.n, 0)::BIGINT AS pending_invoices,
       coalesce(p.t, 0)::DECIMAL(20,2) AS pending_amount
FROM users LEFT JOIN u ON u.user_id = users.id LEFT JOIN p ON p.user_id = users.id
