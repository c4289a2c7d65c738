-- uses: series
SELECT station_id, idx, ts, reading_id, temperature_f, humidity_pct, pressure_in, condition_text
FROM series
