-- uses: reports, slot_readings
SELECT
    accident_id,
    station_id,
    slot_start,
    reading_id,
    temperature_f,
    humidity_pct,
    pressure_in,
    condition_text
FROM reports
LEFT JOIN slot_readings USING (station_id, slot_start)
WHERE station_id IS NOT NULL AND slot_start IS NOT NULL
