-- uses: readings
SELECT
    station_id, ts, reading_id, fetched_at, temperature_f, humidity_pct, pressure_in, condition_text
FROM readings
WHERE ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY station_id, ts ORDER BY fetched_at DESC, reading_id DESC
) = 1
