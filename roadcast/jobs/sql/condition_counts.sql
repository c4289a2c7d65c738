-- uses: readings
SELECT
    station_id,
    condition_text,
    count(*) AS readings,
    row_number() OVER (PARTITION BY station_id ORDER BY condition_text)::INT AS label_order
FROM readings
WHERE condition_text IS NOT NULL
GROUP BY station_id, condition_text
