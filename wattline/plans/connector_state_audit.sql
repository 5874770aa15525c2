-- Connector status disagreeing with active sessions, and completed sessions without an invoice.
WITH a AS (SELECT connector_id, count(*) AS n FROM sessions WHERE status = 'active' AND connector_id IS NOT NULL
           GROUP BY connector_id),
c AS (SELECT c.id, c.status, coalesce(a.n, 0) AS n FROM connectors c LEFT JOIN a ON a.connector_id = c.id)
SELECT 'connector' AS entity, id, 'in_use_without_session' AS issue FROM c WHERE status = 'in_use' AND n = 0
UNION ALL SELECT 'connector', id, 'busy_but_available' FROM c WHERE status IS DISTINCT FROM 'in_use' AND n > 0
UNION ALL SELECT 'connector', id, 'several_active' FROM c WHERE n >= 2
UNION ALL SELECT 'session', s.id, 'completed_without_invoice' FROM sessions s
  WHERE s.status = 'completed' AND NOT EXISTS (SELECT 1 FROM invoices i WHERE i.session_id = s.id)
