-- uses: readings
SELECT
    station_id,
    obs_day,
    count(*) AS readings,
    min(temperature_f) AS min_temperature_f,
    max(temperature_f) AS max_temperature_f,
    avg(temperature_f) AS mean_temperature_f,
    avg(humidity_pct) AS mean_humidity_pct,
    avg(pressure_in) AS mean_pressure_in
FROM readings
WHERE ts IS NOT NULL
GROUP BY ALL
