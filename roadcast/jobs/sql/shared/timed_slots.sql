-- uses: dates, clocks
-- All training slots with typed times and the day flag.
SELECT
    training_slots.*,
    coalesce(dates.day_first, dates.month_first) + clocks.elapsed AS ts,
    CASE day_night WHEN 'กลางวัน' THEN 1 WHEN 'กลางคืน' THEN 0 END AS is_day
FROM training_slots
LEFT JOIN dates ON dates.raw = slot_date
LEFT JOIN clocks ON clocks.raw = slot_time
