-- uses: series
SELECT station_id, reading_id, ts, temperature_f, humidity_pct, pressure_in, condition_text
FROM series
WHERE from_end = 1
