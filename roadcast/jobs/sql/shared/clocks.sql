-- Every readable clock text of the data, as the time since midnight.
WITH texts AS (
    SELECT obs_time AS raw FROM weather_readings
    UNION SELECT accident_time FROM accidents
    UNION SELECT slot_time FROM training_slots
), fields AS (
    SELECT
        raw,
        regexp_extract(
            upper(regexp_replace(raw, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')),
            '^(\d\d?):([0-5]\d)(?::([0-5]\d))?(?: (AM|PM))?$',
            ['h', 'm', 's', 'half']
        ) AS part,
        TRY_CAST(part['h'] AS INT) AS h,
        60 * TRY_CAST(part['m'] AS INT) + coalesce(TRY_CAST(part['s'] AS INT), 0) AS past_hour
    FROM texts
)
SELECT
    raw,
    to_seconds(
        past_hour
        + 3600 * CASE part.half WHEN 'AM' THEN h % 12 WHEN 'PM' THEN h % 12 + 12 ELSE h END
    ) AS elapsed
FROM fields
WHERE CASE WHEN part.half = '' THEN h <= 23 ELSE h BETWEEN 1 AND 12 END
