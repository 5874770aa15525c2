-- Without peak_at, which may be any instant of the highest load. The load is highest where some session begins, or at midnight.
WITH drawing AS (
    SELECT station_id, start_time AS s, end_time AS e, energy_kwh::DOUBLE * 3.6e9 / (epoch_us(end_time) - epoch_us(start_time)) AS kw
    FROM sessions WHERE start_time < end_time AND energy_kwh > 0 AND station_id IS NOT NULL),
days AS (
    SELECT *, unnest(generate_series(s::DATE, (e - INTERVAL 1 MICROSECOND)::DATE, INTERVAL 1 DAY))::DATE AS day FROM drawing),
moments AS (SELECT DISTINCT station_id, day, greatest(s, day::TIMESTAMP) AS at FROM days),
loads AS (
    SELECT m.station_id, m.day, m.at, sum(d.kw) AS load
    FROM moments m JOIN days d ON d.station_id = m.station_id AND d.day = m.day AND d.s <= m.at AND d.e > m.at
    GROUP BY m.station_id, m.day, m.at)
SELECT station_id, day, max(load) AS peak_kw,
    coalesce((SELECT sum(max_power_kw) FROM connectors c WHERE c.station_id = loads.station_id), 0)::DECIMAL(20, 2) AS installed_kw
FROM loads GROUP BY station_id, day
