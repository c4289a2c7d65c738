-- uses: reports
SELECT
    road,
    month(accident_date)::INT AS month_no,
    count(*) AS accidents,
    coalesce(sum(vehicles), 0)::BIGINT AS vehicles
FROM reports
WHERE road IS NOT NULL AND accident_date IS NOT NULL
GROUP BY ALL
