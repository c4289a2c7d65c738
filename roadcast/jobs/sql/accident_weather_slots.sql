-- uses: slot_readings, reports
SELECT
    station_id,
    slot_start,
    temperature_f,
    humidity_pct,
    pressure_in,
    condition_text,
    if(hour(slot_start) BETWEEN 6 AND 17, 'กลางวัน', 'กลางคืน') AS day_night,
    least(count(accident_id), 1) AS accident,
    coalesce(sum(wheels_lt4), 0)::BIGINT AS acc_lt4,
    coalesce(sum(wheels_eq4), 0)::BIGINT AS acc_eq4,
    coalesce(sum(wheels_gt4), 0)::BIGINT AS acc_gt4
FROM slot_readings
LEFT JOIN reports USING (station_id, slot_start)
GROUP BY ALL
