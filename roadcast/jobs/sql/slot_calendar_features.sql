-- uses: timed_slots
SELECT
    slot_id,
    ts::DATE AS slot_day,
    hour(ts)::INT AS hour_of_day,
    (isodow(ts) - 1)::INT AS day_of_week,
    month(ts)::INT AS month_no,
    monthname(ts) AS month_name,
    is_day
FROM timed_slots
