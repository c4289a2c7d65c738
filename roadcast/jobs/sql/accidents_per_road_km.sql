-- uses: ways_to_edges
WITH lengths AS (
    SELECT road_ref AS road, sum(length_m) / 1000 AS length_km
    FROM ways_to_edges
    WHERE status = 'ok' AND road_ref IS NOT NULL
    GROUP BY ALL
)
SELECT
    road,
    length_km,
    count(accident_id) AS accidents,
    count(accident_id) / nullif(length_km, 0) AS accidents_per_km
FROM lengths
LEFT JOIN accidents USING (road)
GROUP BY road, length_km
