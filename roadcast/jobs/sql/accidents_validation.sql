-- uses: reports, clocks
WITH originals AS (
    SELECT min(accident_id) AS first_id, * EXCLUDE (accident_id) FROM accidents GROUP BY ALL
), checked AS (
    SELECT
        accident_id,
        accident_date IS NULL AS bad_date,
        clocks.raw IS NULL AS bad_time,
        road IS NULL OR regexp_full_match(road, '[\pZ\t-\r\x85]*') AS no_road,
        (abs(lat) <= 90 AND abs(lon) <= 180 AND (lat <> 0 OR lon <> 0)) IS NOT TRUE AS bad_position,
        (vehicles >= 0 AND wheels_lt4 >= 0 AND wheels_eq4 >= 0 AND wheels_gt4 >= 0) IS NOT TRUE
            AS bad_count,
        vehicles <> wheels_lt4::HUGEINT + wheels_eq4 + wheels_gt4 AS sum_mismatch,
        accident_id NOT IN (SELECT first_id FROM originals) AS "repeat"
    FROM reports
    LEFT JOIN clocks ON clocks.raw = accident_time
)
SELECT accident_id, fault
FROM checked UNPIVOT (failed FOR fault IN (COLUMNS(* EXCLUDE (accident_id))))
WHERE failed
