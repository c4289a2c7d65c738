-- uses: readings
SELECT
    station_id,
    min(ts)::DATE AS first_day,
    max(ts)::DATE AS last_day,
    max(ts) AS last_ts,
    max(ts) + INTERVAL 1 HOUR AS forecast_start,
    count(ts) AS readings
FROM readings
GROUP BY station_id
