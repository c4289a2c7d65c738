-- uses: series_values
WITH scalers AS (
    SELECT
        station_id,
        variable,
        min(reading) AS low,
        coalesce(nullif(max(reading) - min(reading), 0), 1) AS span
    FROM series_values
    WHERE idx < n * 4 // 5
    GROUP BY ALL
)
SELECT
    station_id,
    ts,
    variable,
    idx < n * 4 // 5 AS fitted,
    (reading - low) / span AS scaled,
    reading AS restored
FROM series_values
JOIN scalers USING (station_id, variable)
