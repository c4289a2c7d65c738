-- uses: road_geojson_load
WITH lines AS (
    SELECT
        feature_id,
        road_ref,
        (generate_subscripts(paths, 1) - 1)::INT AS line_no,
        unnest(paths) AS path
    FROM road_geojson_load
)
SELECT 'all' AS layer, feature_id, line_no, path, [150, 150, 150] AS color, 4 AS width FROM lines
UNION ALL
SELECT 'selected', feature_id, line_no, path, [255, 0, 0], 12 FROM lines WHERE road_ref = '4'
