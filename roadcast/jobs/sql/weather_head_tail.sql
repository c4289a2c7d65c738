-- uses: series
WITH ends AS (
    SELECT 'head' AS side, * FROM series WHERE idx < 5
    UNION ALL
    SELECT 'tail', * FROM series WHERE from_end <= 5
)
SELECT
    station_id,
    side,
    row_number() OVER (PARTITION BY station_id, side ORDER BY ts)::INT AS row_no,
    ts,
    temperature_f,
    humidity_pct,
    pressure_in
FROM ends
