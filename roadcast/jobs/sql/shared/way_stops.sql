-- Every node of every distinct way in order, with the position of the node before it.
WITH stops AS (
    SELECT way_id, generate_subscripts(node_ids, 1) AS place, unnest(node_ids) AS node_id
    FROM (SELECT DISTINCT * FROM road_ways)
)
SELECT *, lag(lon) OVER along AS prev_lon, lag(lat) OVER along AS prev_lat
FROM stops
LEFT JOIN (SELECT DISTINCT * FROM road_nodes) USING (node_id)
WINDOW along AS (PARTITION BY way_id ORDER BY place)
