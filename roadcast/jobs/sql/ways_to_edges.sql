-- uses: way_stops
WITH drawn AS (
    SELECT
        way_id,
        count(lon) AS found,
        list([lon, lat] ORDER BY place) AS points,
        sum(2 * 6371009 * asin(sqrt(
            sin(radians(lat - prev_lat) / 2) ** 2
            + cos(radians(lat)) * cos(radians(prev_lat)) * sin(radians(lon - prev_lon) / 2) ** 2
        ))) AS metres
    FROM way_stops
    GROUP BY way_id
)
SELECT
    way_id,
    road_ref,
    highway,
    CASE
        WHEN len(node_ids) < 2 THEN 'too_short'
        WHEN found < len(node_ids) THEN 'missing_node'
        ELSE 'ok'
    END AS status,
    if(status = 'ok', points, NULL) AS path,
    if(status = 'ok', metres, NULL) AS length_m
FROM (SELECT DISTINCT * FROM road_ways)
LEFT JOIN drawn USING (way_id)
