-- uses: road_geojson_load
WITH counted AS (
    SELECT road, count(accident_id) AS hits, greatest(max(count(accident_id)) OVER (), 1) AS worst
    FROM (SELECT DISTINCT road_ref AS road FROM road_geojson_load WHERE road_ref IS NOT NULL)
    LEFT JOIN accidents USING (road)
    GROUP BY road
), exact AS (
    SELECT *, 100 + 900 * hits // worst + (2 * (900 * hits % worst) >= worst)::INT AS hundredths
    FROM counted
)
SELECT
    road,
    hits AS accidents,
    1 + 9 * hits / worst AS risk,
    printf('%d.%02d %%', hundredths // 100, hundredths % 100) AS risk_text
FROM exact
