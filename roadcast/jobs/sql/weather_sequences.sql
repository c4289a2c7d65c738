-- uses: weather_minmax_scale
SELECT
    station_id,
    idx - 24 AS sample_no,
    ts,
    split_name,
    list([temperature_scaled, humidity_scaled, pressure_scaled]) OVER (
        PARTITION BY station_id ORDER BY ts ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING
    ) AS x,
    [temperature_scaled, humidity_scaled, pressure_scaled] AS y
FROM series
JOIN weather_minmax_scale USING (station_id, ts)
QUALIFY len(x) = 24
