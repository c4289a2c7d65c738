-- uses: reports
SELECT
    road,
    (isodow(ts) - 1)::INT AS day_of_week,
    hour(ts)::INT AS hour_of_day,
    hour_of_day BETWEEN 6 AND 17 AS is_day,
    count(*) AS accidents,
    count(*) / sum(count(*)) OVER (PARTITION BY road) AS road_share
FROM reports
WHERE road IS NOT NULL AND ts IS NOT NULL
GROUP BY road, day_of_week, hour_of_day
