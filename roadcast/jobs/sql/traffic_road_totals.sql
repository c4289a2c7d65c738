SELECT
    grouping(road) = 1 AS is_total,
    road,
    count(*) AS count_lines,
    coalesce(sum(wheels_lt4), 0)::BIGINT AS total_lt4,
    coalesce(sum(wheels_eq4), 0)::BIGINT AS total_eq4,
    coalesce(sum(wheels_gt4), 0)::BIGINT AS total_gt4
FROM traffic_counts
WHERE road IS DISTINCT FROM 'รวม'
GROUP BY ROLLUP (road)
