-- uses: series
SELECT
    station_id,
    lag(ts) OVER (PARTITION BY station_id ORDER BY ts) AS gap_start,
    ts AS gap_end,
    date_diff('second', gap_start, ts) AS gap_seconds
FROM series
QUALIFY gap_seconds > 3600
