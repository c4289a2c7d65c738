-- uses: usable_slots
SELECT
    station_id,
    split_name,
    batch_no,
    count(*)::INT AS samples,
    first(slot_id ORDER BY idx) AS first_slot_id,
    last(slot_id ORDER BY idx) AS last_slot_id,
    sum(accident)::BIGINT AS accidents
FROM usable_slots
WHERE idx >= 24
GROUP BY ALL
