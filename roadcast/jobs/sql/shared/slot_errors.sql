-- uses: usable_slots
-- For each slot and target, the error of repeating the slot before it.
SELECT
    *,
    actual - lag(actual) OVER (PARTITION BY station_id, target ORDER BY idx) AS miss,
    greatest(max(actual) OVER targets - min(actual) OVER targets, 1) AS span
FROM usable_slots UNPIVOT (actual FOR target IN (accident, acc_lt4, acc_eq4, acc_gt4))
WINDOW targets AS (PARTITION BY target)
