-- uses: series
SELECT
    station_id,
    (169 - from_end)::INT AS step,
    last_ts + to_hours(step) AS ts,
    series.ts AS source_ts,
    humidity_pct,
    pressure_in
FROM series
WHERE n >= 168 AND from_end <= 168
