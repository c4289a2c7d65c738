-- uses: accident_weather_slots
SELECT
    condition_text,
    day_night,
    count(*) AS slots,
    sum(accident)::BIGINT AS accident_slots,
    avg(accident) AS accident_rate,
    accident_rate / (SELECT nullif(avg(accident), 0) FROM accident_weather_slots) AS relative_risk
FROM accident_weather_slots
GROUP BY condition_text, day_night
