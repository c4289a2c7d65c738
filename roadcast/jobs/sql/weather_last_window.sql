-- uses: series
SELECT
    station_id,
    min(ts) AS first_ts,
    max(ts) AS last_ts,
    list([temperature_f, humidity_pct, pressure_in] ORDER BY ts) AS x
FROM series
WHERE n >= 24 AND from_end <= 24
GROUP BY station_id
