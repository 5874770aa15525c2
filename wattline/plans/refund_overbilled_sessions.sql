WITH judged AS (
    SELECT id, user_id, energy_kwh, epoch_us(end_time) - epoch_us(start_time) AS us,
        TRY_CAST(tariff_snapshot ->> 'max_power_kw' AS DECIMAL(10, 2)) AS kw,
        coalesce(TRY_CAST(tariff_snapshot ->> 'price_per_kwh' AS DECIMAL(10, 4)), 0) AS per_kwh,
        coalesce(TRY_CAST(tariff_snapshot ->> 'price_per_minute' AS DECIMAL(10, 4)), 0) AS per_minute
    FROM (SELECT * FROM sessions WHERE json_valid(tariff_snapshot))
    WHERE status = 'completed' AND energy_kwh IS NOT NULL AND start_time <= end_time),
-- whole numbers only: kW in hundredths, kWh in thousandths, prices in ten-thousandths
possible AS (
    SELECT *, ((kw * 100)::HUGEINT * us + 180000000) // 360000000 AS milli FROM judged WHERE kw > 0)
SELECT id AS session_id, user_id, energy_kwh, (milli / 1000.0)::DECIMAL(20, 3) AS possible_kwh, billed AS billed_total, fixed AS corrected_total,
    greatest(billed - fixed, 0)::DECIMAL(20, 2) AS refund
FROM (
    SELECT *, (((11 * (60000 * milli * (per_kwh * 10000)::HUGEINT + us * (per_minute * 10000)::HUGEINT) + 30000000000) // 60000000000) / 100.0)::DECIMAL(20, 2) AS fixed,
        coalesce((SELECT sum(total_amount) FROM invoices i WHERE i.session_id = possible.id AND i.status IS DISTINCT FROM 'void'), 0)::DECIMAL(20, 2) AS billed
    FROM possible WHERE energy_kwh * 1000 > milli)
