-- Invoice and payment disagreements; only completed payments count.
WITH p AS (SELECT invoice_id, count(*) AS n, sum(amount) AS s FROM payments WHERE status = 'completed'
           GROUP BY invoice_id),
j AS (SELECT i.id AS invoice_id, i.status, i.total_amount, coalesce(p.n, 0) AS n,
             coalesce(p.s, 0)::DECIMAL(20,2) AS s FROM invoices i LEFT JOIN p ON p.invoice_id = i.id)
SELECT invoice_id, 'missing_payment' AS issue, n::BIGINT AS payments, s AS paid_sum FROM j
  WHERE status = 'paid' AND n = 0
UNION ALL SELECT invoice_id, 'unpaid_with_payment', n, s FROM j WHERE n > 0 AND status IS DISTINCT FROM 'paid'
UNION ALL SELECT invoice_id, 'duplicate_payment', n, s FROM j WHERE n >= 2
UNION ALL SELECT invoice_id, 'amount_mismatch', n, s FROM j
  WHERE n > 0 AND (total_amount IS NULL OR s <> total_amount)
UNION ALL SELECT p.invoice_id, 'orphan_payment', p.n::BIGINT, coalesce(p.s, 0)::DECIMAL(20,2) FROM p
  WHERE p.invoice_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM invoices i WHERE i.id = p.invoice_id)
