WITH entries AS (
    SELECT user_id, date_trunc('month', created_at)::DATE AS month, total_amount AS charged, 0 AS paid
    FROM invoices WHERE status IS DISTINCT FROM 'void' AND total_amount IS NOT NULL
    UNION ALL
    SELECT user_id, date_trunc('month', created_at)::DATE, 0, amount FROM payments WHERE status = 'completed' AND amount IS NOT NULL),
known AS (SELECT * FROM entries WHERE user_id IS NOT NULL AND month IS NOT NULL),
calendar AS (
    SELECT user_id, unnest(generate_series(min(month), (SELECT max(month) FROM known), INTERVAL 1 MONTH))::DATE AS month
    FROM known GROUP BY user_id)
SELECT c.user_id, c.month,
    coalesce((SELECT sum(charged - paid) FROM known k WHERE k.user_id = c.user_id AND k.month < c.month), 0)::DECIMAL(20, 2) AS opening_balance,
    coalesce((SELECT sum(charged) FROM known k WHERE k.user_id = c.user_id AND k.month = c.month), 0)::DECIMAL(20, 2) AS charged,
    coalesce((SELECT sum(paid) FROM known k WHERE k.user_id = c.user_id AND k.month = c.month), 0)::DECIMAL(20, 2) AS paid,
    coalesce((SELECT sum(charged - paid) FROM known k WHERE k.user_id = c.user_id AND k.month <= c.month), 0)::DECIMAL(20, 2) AS closing_balance
FROM calendar c
