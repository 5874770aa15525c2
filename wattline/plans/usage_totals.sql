-- Per user, count, energy and pre-tax cost of completed sessions.
SELECT user_id, count(*)::BIGINT AS total_sessions,
       coalesce(sum(energy_kwh), 0)::DECIMAL(20,3) AS total_energy,
       coalesce(sum(cost), 0)::DECIMAL(20,2) AS total_spent
FROM sessions WHERE status = 'completed' GROUP BY user_id
