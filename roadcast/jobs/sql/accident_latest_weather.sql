-- uses: reports, series
SELECT
    accident_id,
    reports.ts,
    series.ts AS weather_ts,
    temperature_f,
    humidity_pct,
    pressure_in,
    condition_text
FROM reports
LEFT JOIN series
    ON series.station_id = reports.station_id
    AND series.ts BETWEEN reports.ts - INTERVAL 3 HOUR AND reports.ts
QUALIFY row_number() OVER (PARTITION BY accident_id ORDER BY series.ts DESC) = 1
