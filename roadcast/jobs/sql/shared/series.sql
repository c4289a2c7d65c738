-- uses: readings
-- The clean series of each station, with each row's position from both ends.
WITH winners AS (
    SELECT station_id, ts, reading_id, temperature_f, humidity_pct, pressure_in, condition_text
    FROM readings
    WHERE ts IS NOT NULL AND temperature_f + humidity_pct + pressure_in IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY station_id, ts ORDER BY fetched_at DESC, reading_id DESC
    ) = 1
)
SELECT
    *,
    row_number() OVER (PARTITION BY station_id ORDER BY ts) - 1 AS idx,
    count(*) OVER (PARTITION BY station_id) AS n,
    max(ts) OVER (PARTITION BY station_id) AS last_ts,
    n - idx AS from_end,
    CASE WHEN idx >= 24 THEN if(idx - 24 < (n - 24) * 4 // 5, 'train', 'test') END AS split_name
FROM winners
