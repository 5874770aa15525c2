-- Each pay call's invoice, found only when the caller owns it.
WITH calls AS (
  SELECT req_id, any_value(user_id) AS user_id, any_value(path_id) AS invoice_id FROM api_requests
  WHERE route = 'POST /api/billing/pay/{invoice_id}' GROUP BY req_id
)
SELECT c.req_id, c.invoice_id, i.id IS NOT NULL AS found, CASE WHEN i.id IS NULL THEN 'not_found' END AS reason,
       i.status, i.total_amount
FROM calls c LEFT JOIN invoices i ON i.id = c.invoice_id AND i.user_id = c.user_id
