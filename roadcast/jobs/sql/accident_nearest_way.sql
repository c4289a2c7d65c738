-- uses: ways_to_edges
WITH pieces AS (
    SELECT way_id, road_ref, prev_lon AS x1, prev_lat AS y1, lon AS x2, lat AS y2
    FROM way_stops
    JOIN ways_to_edges USING (way_id)
    WHERE status = 'ok' AND place > 1
), measured AS (
    SELECT
        accident_id,
        way_id,
        road_ref,
        (lon - x1) * cos(radians(lat)) AS px,
        lat - y1 AS py,
        (x2 - x1) * cos(radians(lat)) AS dx,
        y2 - y1 AS dy,
        greatest(0, least(1, (px * dx + py * dy) / nullif(dx * dx + dy * dy, 0))) AS along,
        111195 * sqrt((px - along * dx) ** 2 + (py - along * dy) ** 2) AS metres
    FROM accidents
    JOIN pieces ON lat BETWEEN least(y1, y2) - 0.001 AND greatest(y1, y2) + 0.001
    WHERE abs(lat) <= 90 AND abs(lon) <= 180
), tied AS (
    SELECT *, min(metres) OVER (PARTITION BY accident_id) AS distance_m
    FROM measured
    WHERE metres <= 101
    QUALIFY distance_m <= 100 AND metres <= distance_m + 0.001
)
SELECT accident_id, way_id, road_ref, distance_m
FROM accidents
LEFT JOIN tied USING (accident_id)
QUALIFY row_number() OVER (PARTITION BY accident_id ORDER BY way_id) = 1
