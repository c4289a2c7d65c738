-- uses: reports
SELECT
    CASE grouping(road, month_start) WHEN 0 THEN 'month' WHEN 1 THEN 'road' ELSE 'all' END AS grain,
    road,
    month_start,
    count(*) AS accidents,
    coalesce(sum(vehicles), 0)::BIGINT AS vehicles,
    coalesce(sum(wheels_lt4), 0)::BIGINT AS wheels_lt4,
    coalesce(sum(wheels_eq4), 0)::BIGINT AS wheels_eq4,
    coalesce(sum(wheels_gt4), 0)::BIGINT AS wheels_gt4
FROM (SELECT *, date_trunc('month', accident_date)::DATE AS month_start FROM reports)
WHERE road IS NOT NULL AND accident_date IS NOT NULL
GROUP BY ROLLUP (road, month_start)
