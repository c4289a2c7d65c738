-- uses: used_pages, page_rows
WITH calendar AS (
    SELECT
        station_id,
        unnest(range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 DAY))::DATE AS page_date
    FROM (SELECT DISTINCT station_id FROM weather_pages)
)
SELECT
    station_id,
    page_date,
    CASE WHEN page_id IS NULL THEN 'failed' WHEN count(row_no) = 0 THEN 'empty' ELSE 'ok' END
        AS status,
    page_id,
    count(row_no)::INT AS body_rows,
    (count(*) FILTER (len(cells) >= 10))::INT AS observation_rows
FROM calendar
LEFT JOIN used_pages USING (station_id, page_date)
LEFT JOIN page_rows USING (page_id)
GROUP BY station_id, page_date, page_id
