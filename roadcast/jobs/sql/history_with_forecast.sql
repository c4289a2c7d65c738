-- uses: seasonal_naive_forecast
WITH points AS (
    SELECT station_id, ts, 'history' AS kind, humidity_pct, pressure_in
    FROM series
    WHERE from_end <= 168
    UNION ALL
    SELECT station_id, ts, 'forecast', humidity_pct, pressure_in FROM seasonal_naive_forecast
)
SELECT station_id, variable, ts, kind, reading
FROM points UNPIVOT (reading FOR variable IN (humidity_pct, pressure_in))
