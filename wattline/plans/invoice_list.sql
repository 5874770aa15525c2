-- Every invoice with its session's station, energy and times, newest first per user.
SELECT i.id, i.user_id, i.total_amount, i.status, x.station_name, x.energy_kwh, x.session_start, x.session_end,
       row_number() OVER (PARTITION BY i.user_id ORDER BY i.created_at DESC NULLS FIRST, i.id DESC)::INT AS position
FROM invoices i
LEFT JOIN (SELECT s.id AS sid, st.name AS station_name, s.energy_kwh, s.start_time AS session_start,
                  s.end_time AS session_end
           FROM sessions s JOIN stations st ON st.id = s.station_id) x ON x.sid = i.session_id
