-- uses: ways_to_edges, province_sides
WITH targets AS (
    SELECT way_id, road_ref, highway, path
    FROM ways_to_edges
    WHERE status = 'ok'
        AND regexp_matches(highway, 'trunk|primary')
        AND road_ref IN ('4', '42', '43', '407')
), inside AS (
    SELECT province_id, way_id, place
    FROM way_stops
    SEMI JOIN targets USING (way_id)
    JOIN province_sides ON least(y1, y2) <= lat AND lat < greatest(y1, y2)
    GROUP BY ALL
    HAVING count_if(lon < x1 + (x2 - x1) * (lat - y1) / (y2 - y1)) % 2 = 1
)
SELECT province_id, way_id, road_ref, highway, path
FROM inside
JOIN targets USING (way_id)
GROUP BY ALL
HAVING count(*) = len(path)
