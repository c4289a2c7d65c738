-- uses: page_lines
-- The observations of the pages that count, typed.
SELECT
    station_id,
    page_date,
    row_no,
    page_id,
    page_date + try_strptime(
        regexp_extract(upper(obs_time), '^\d\d?(:\d\d){1,2}( [AP]M)?$'),
        ['%I:%M %p', '%I:%M:%S %p', '%H:%M', '%H:%M:%S']
    )::TIME AS ts,
    TRY_CAST(
        regexp_extract(trim(replace(temperature_f, '°F', '')), '^[+-]?\d+(\.\d+)?$')
        AS DOUBLE
    ) AS temperature_f,
    TRY_CAST(
        regexp_extract(trim(replace(humidity_pct, '%', '')), '^[+-]?\d+(\.\d+)?$')
        AS DOUBLE
    ) AS humidity_pct,
    TRY_CAST(
        regexp_extract(trim(regexp_replace(wind_speed, 'km/h|mph', '', 'g')), '^[+-]?\d+(\.\d+)?$')
        AS DOUBLE
    ) AS wind_speed,
    TRY_CAST(
        regexp_extract(trim(replace(pressure_in, 'in', '')), '^[+-]?\d+(\.\d+)?$')
        AS DOUBLE
    ) AS pressure_in,
    condition_text
FROM page_lines
