-- uses: readings
SELECT
    station_id,
    obs_day,
    row_number() OVER (PARTITION BY station_id ORDER BY obs_day)::INT AS day_no,
    count(*) AS readings
FROM readings
WHERE ts IS NOT NULL
GROUP BY station_id, obs_day
