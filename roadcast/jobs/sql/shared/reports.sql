-- uses: dates, clocks
-- The accidents with typed dates and times.
SELECT
    accidents.* REPLACE (dates.day_first AS accident_date),
    dates.day_first + clocks.elapsed AS ts,
    time_bucket(INTERVAL 30 MINUTE, ts) AS slot_start
FROM accidents
LEFT JOIN dates ON dates.raw = accidents.accident_date
LEFT JOIN clocks ON clocks.raw = accident_time
