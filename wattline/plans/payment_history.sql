-- Payments whose invoice exists, with the invoice total, newest first per user.
SELECT p.id, p.user_id, p.invoice_id, p.amount, i.total_amount AS invoice_total,
       row_number() OVER (PARTITION BY p.user_id ORDER BY p.created_at DESC NULLS FIRST, p.id DESC)::INT AS position
FROM payments p JOIN invoices i ON i.id = p.invoice_id
