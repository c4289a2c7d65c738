-- uses: reports, traffic_road_totals
SELECT
    road,
    accident_date,
    count(*) AS accidents,
    coalesce(sum(vehicles), 0)::BIGINT AS vehicles,
    total_lt4,
    total_eq4,
    total_gt4
FROM reports
LEFT JOIN traffic_road_totals USING (road)
WHERE road IS NOT NULL AND accident_date IS NOT NULL
GROUP BY ALL
