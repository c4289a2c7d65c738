WITH both_tables AS (
    SELECT road, true AS crashed, wheels_lt4, wheels_eq4, wheels_gt4 FROM accidents
    UNION ALL
    SELECT road, false, wheels_lt4, wheels_eq4, wheels_gt4 FROM traffic_counts
)
SELECT
    road,
    right(class_column, 3) AS wheel_class,
    coalesce(sum(amount) FILTER (crashed), 0)::BIGINT AS involved,
    coalesce(sum(amount) FILTER (NOT crashed), 0)::BIGINT AS counted,
    1000 * involved / nullif(counted, 0) AS per_thousand
FROM both_tables
UNPIVOT INCLUDE NULLS (amount FOR class_column IN (wheels_lt4, wheels_eq4, wheels_gt4))
WHERE road <> 'รวม'
GROUP BY road, wheel_class
