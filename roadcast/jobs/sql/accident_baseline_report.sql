-- uses: slot_errors
WITH per_target AS (
    SELECT
        station_id,
        target,
        count(*) AS samples,
        avg(abs(miss)) AS mae,
        CASE
            WHEN count(DISTINCT actual) = 1 THEN bool_and(miss = 0)::INT
            ELSE 1 - sum(miss * miss) / (sum(actual * actual) - sum(actual) ** 2 / count(*))
        END AS r2
    FROM slot_errors
    WHERE split_name = 'test'
    GROUP BY ALL
)
SELECT * FROM per_target
UNION ALL
SELECT station_id, 'all', samples, avg(mae), avg(r2) FROM per_target GROUP BY ALL
