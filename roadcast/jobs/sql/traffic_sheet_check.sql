SELECT
    sheet_id,
    right(class_column, 3) AS wheel_class,
    coalesce(sum(amount) FILTER (road IS DISTINCT FROM 'รวม'), 0)::BIGINT AS counted,
    (sum(amount) FILTER (road = 'รวม'))::BIGINT AS stated,
    stated - counted AS difference
FROM traffic_counts
UNPIVOT INCLUDE NULLS (amount FOR class_column IN (wheels_lt4, wheels_eq4, wheels_gt4))
GROUP BY sheet_id, wheel_class
HAVING stated IS DISTINCT FROM counted
