-- uses: readings
WITH fields AS (
    SELECT
        reading_id,
        station_id,
        unnest(['obs_date', 'obs_time', 'temperature_f', 'humidity_pct', 'pressure_in'])
            AS field_name,
        unnest(['', '', '°F', '%', 'in']) AS unit,
        unnest([
            line.obs_date, line.obs_time, line.temperature_f, line.humidity_pct, line.pressure_in
        ]) AS raw_text,
        unnest([epoch(obs_day), epoch(elapsed), temperature_f, humidity_pct, pressure_in]) AS parsed
    FROM readings
)
SELECT
    reading_id,
    field_name,
    station_id,
    if(
        NOT regexp_full_match(
            replace(raw_text, unit, ''), '(?i)[\pZ\t-\r\x85]*(nan)?[\pZ\t-\r\x85]*'
        ),
        'malformed',
        'missing'
    ) AS fault,
    raw_text
FROM fields
WHERE parsed IS NULL
