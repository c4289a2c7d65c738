-- uses: series
WITH hours AS (
    SELECT station_id, date_trunc('hour', ts) AS observed_hour, count(*) AS lines,
        avg(temperature_f) AS t, avg(humidity_pct) AS h, avg(pressure_in) AS p,
        first(condition_text ORDER BY ts) AS condition_text
    FROM series GROUP BY ALL
), spans AS (
    SELECT *, date_diff('hour', observed_hour, lead(observed_hour) OVER w) AS apart,
        lead(t) OVER w - t AS dt, lead(h) OVER w - h AS dh, lead(p) OVER w - p AS dp
    FROM hours WINDOW w AS (PARTITION BY station_id ORDER BY observed_hour)
)
SELECT station_id, observed_hour + to_hours(step) AS hour_start,
    CASE WHEN step = 0 THEN lines ELSE 0 END AS readings,
    t + coalesce(dt * step / apart, 0) AS temperature_f,
    h + coalesce(dh * step / apart, 0) AS humidity_pct,
    p + coalesce(dp * step / apart, 0) AS pressure_in,
    condition_text
FROM spans, range(25) AS steps(step)
WHERE step = 0 OR (step < apart AND apart <= 25)
