-- Invoiced money per station and day of the session's end, with the paid part of the total.
SELECT s.station_id, CAST(s.end_time AS DATE) AS day, count(*)::BIGINT AS invoices,
       coalesce(sum(i.amount), 0)::DECIMAL(20,2) AS amount, coalesce(sum(i.tax_amount), 0)::DECIMAL(20,2) AS tax_amount,
       coalesce(sum(i.total_amount), 0)::DECIMAL(20,2) AS total_amount,
       coalesce(sum(CASE WHEN i.status = 'paid' THEN i.total_amount END), 0)::DECIMAL(20,2) AS paid_amount
FROM invoices i JOIN sessions s ON s.id = i.session_id
GROUP BY s.station_id, CAST(s.end_time AS DATE)
