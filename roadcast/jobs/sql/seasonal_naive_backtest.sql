-- uses: series_values
WITH misses AS (
    SELECT
        *,
        reading - lag(reading, 168) OVER (PARTITION BY station_id, variable ORDER BY ts) AS miss
    FROM series_values
    WHERE variable <> 'temperature_f'
)
SELECT station_id, variable, count(*) AS samples, avg(abs(miss)) AS mae, avg(miss * miss) AS mse
FROM misses
WHERE idx >= 168
GROUP BY ALL
