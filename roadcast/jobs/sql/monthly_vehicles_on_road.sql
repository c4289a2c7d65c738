-- uses: reports
SELECT
    month(accident_date)::INT AS month_no,
    strftime(accident_date, '%b') AS month_name,
    coalesce(sum(vehicles), 0)::BIGINT AS vehicles
FROM reports
WHERE road = '4' AND accident_date IS NOT NULL
GROUP BY ALL
