-- The page that counts for each station and day of 2024.
SELECT station_id, page_date, page_id
FROM weather_pages
WHERE html IS NOT NULL AND year(page_date) = 2024
QUALIFY row_number() OVER (
    PARTITION BY station_id, page_date ORDER BY fetched_at DESC, page_id DESC
) = 1
