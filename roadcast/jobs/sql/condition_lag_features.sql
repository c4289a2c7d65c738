-- uses: series
SELECT
    later.station_id,
    later.ts,
    earlier.temperature_f AS prev_temperature_f,
    earlier.humidity_pct AS prev_humidity_pct,
    earlier.pressure_in AS prev_pressure_in,
    later.condition_text
FROM series AS later
JOIN series AS earlier ON earlier.station_id = later.station_id AND earlier.idx = later.idx - 1
WHERE later.condition_text IS NOT NULL
