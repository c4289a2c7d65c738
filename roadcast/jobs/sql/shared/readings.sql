-- uses: dates, clocks
-- Each distinct weather line with its typed values; the raw line is the struct `line`.
WITH lines AS (
    SELECT DISTINCT
        *,
        list_transform(
            [
                replace(temperature_f, '°F', ''),
                replace(humidity_pct, '%', ''),
                replace(replace(wind_speed, 'km/h', ''), 'mph', ''),
                replace(pressure_in, 'in', '')
            ],
            lambda bare: TRY_CAST(
                regexp_extract(bare, '^[\pZ\t-\r\x85]*([+-]?\d+(\.\d+)?)[\pZ\t-\r\x85]*$', 1)
                AS DOUBLE
            )
        ) AS numbers
    FROM weather_readings
)
SELECT
    reading_id,
    station_id,
    fetched_at,
    dates.month_first AS obs_day,
    clocks.elapsed,
    dates.month_first + clocks.elapsed AS ts,
    numbers[1] AS temperature_f,
    numbers[2] AS humidity_pct,
    numbers[3] AS wind_speed,
    numbers[4] AS pressure_in,
    nullif(regexp_replace(condition_text, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '')
        AS condition_text,
    lines AS line
FROM lines
LEFT JOIN dates ON dates.raw = obs_date
LEFT JOIN clocks ON clocks.raw = obs_time
