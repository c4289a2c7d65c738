-- uses: dates
WITH periods AS (
    SELECT unnest(string_split('All Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec', ' '))
        AS period
), dated AS (
    SELECT * FROM traffic_slots LEFT JOIN dates ON dates.raw = slot_date
), sums AS (
    SELECT
        period,
        coalesce(sum(total_lt4), 0)::BIGINT AS "Less than 4 wheels",
        coalesce(sum(total_eq4), 0)::BIGINT AS "4 wheels",
        coalesce(sum(total_gt4), 0)::BIGINT AS "More than 4 wheels"
    FROM periods
    LEFT JOIN dated ON period IN ('All', strftime(month_first, '%b'))
    GROUP BY period
)
SELECT * FROM sums UNPIVOT (vehicles FOR vehicle_type IN (COLUMNS(* EXCLUDE (period))))
