-- uses: series_values
WITH scaled AS (
    SELECT
        *,
        min(reading) OVER variables AS low,
        (reading - low) / coalesce(nullif(max(reading) OVER variables - low, 0), 1) AS unit_value
    FROM series_values
    WINDOW variables AS (PARTITION BY variable)
)
SELECT
    station_id,
    ts,
    max(unit_value) FILTER (variable = 'temperature_f') AS temperature_scaled,
    max(unit_value) FILTER (variable = 'humidity_pct') AS humidity_scaled,
    max(unit_value) FILTER (variable = 'pressure_in') AS pressure_scaled
FROM scaled
GROUP BY ALL
