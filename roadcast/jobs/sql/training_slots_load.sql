-- uses: timed_slots
SELECT
    slot_id,
    station_id,
    ts,
    row_number() OVER (ORDER BY ts NULLS LAST, slot_id) - 1 AS row_no,
    row_number() OVER (PARTITION BY station_id ORDER BY ts NULLS LAST, slot_id) - 1
        AS station_row_no
FROM timed_slots
