-- uses: series_values
WITH misses AS (
    SELECT *, reading - lag(reading) OVER (PARTITION BY station_id, variable ORDER BY ts) AS miss
    FROM series_values
)
SELECT station_id, variable, count(*) AS samples, avg(miss * miss) AS mse, avg(abs(miss)) AS mae
FROM misses
WHERE split_name = 'test'
GROUP BY ALL
