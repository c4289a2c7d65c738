-- uses: timed_slots
-- The slots that the accident model can use, with their split and batch.
SELECT
    *,
    row_number() OVER (PARTITION BY station_id ORDER BY ts, slot_id) - 1 AS idx,
    24 + (count(*) OVER (PARTITION BY station_id) - 24) * 4 // 5 AS first_test,
    CASE WHEN idx >= 24 THEN if(idx < first_test, 'train', 'test') END AS split_name,
    (idx - if(split_name = 'train', 24, first_test)) // 32 AS batch_no
FROM timed_slots
WHERE ts IS NOT NULL
    AND is_day IS NOT NULL
    AND NOT (isnan(temperature_f) OR isnan(humidity_pct) OR isnan(pressure_in))
    AND accident + acc_lt4 + acc_eq4 + acc_gt4 IS NOT NULL
