-- Every date text of the data, read in both orders.
WITH texts AS (
    SELECT obs_date AS raw FROM weather_readings
    UNION SELECT accident_date FROM accidents
    UNION SELECT slot_date FROM training_slots
    UNION SELECT slot_date FROM traffic_slots
), trimmed AS (
    SELECT raw, regexp_replace(raw, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS bare FROM texts
)
SELECT
    raw,
    try_strptime(bare, ['%m/%d/%Y', '%Y-%m-%d'])::DATE AS month_first,
    try_strptime(bare, ['%d/%m/%Y', '%Y-%m-%d'])::DATE AS day_first
FROM trimmed
WHERE regexp_full_match(bare, '\d\d?/\d\d?/\d{4}|\d{4}-\d\d-\d\d') AND NOT contains(bare, '0000')
