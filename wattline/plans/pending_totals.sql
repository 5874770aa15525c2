-- Per user, count and tax-inclusive total of pending invoices.
SELECT user_id, count(*)::BIGINT AS pending_invoices, coalesce(sum(total_amount), 0)::DECIMAL(20,2) AS pending_amount
FROM invoices WHERE status = 'pending' GROUP BY user_id
