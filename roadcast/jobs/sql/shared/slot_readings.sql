-- uses: series
-- The earliest series row of each half hour.
SELECT *, time_bucket(INTERVAL 30 MINUTE, ts) AS slot_start
FROM series
QUALIFY row_number() OVER (PARTITION BY station_id, slot_start ORDER BY ts) = 1
