-- uses: page_values
SELECT
    station_id,
    page_date,
    count(*) AS line_count,
    coalesce(sum(temperature_f), 0) AS temperature_sum
FROM page_values
GROUP BY ALL
