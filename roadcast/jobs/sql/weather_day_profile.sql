-- uses: readings
WITH shown AS (
    SELECT *
    FROM readings
    WHERE ts IS NOT NULL
    QUALIFY obs_day = min(obs_day) OVER (PARTITION BY station_id)
)
SELECT reading_id, variable, station_id, ts, strftime(ts, '%H:%M') AS clock_label, reading
FROM shown
UNPIVOT INCLUDE NULLS (reading FOR variable IN (temperature_f, humidity_pct, pressure_in))
