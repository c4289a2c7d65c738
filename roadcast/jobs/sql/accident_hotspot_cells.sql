WITH cells AS (
    SELECT
        road,
        floor(100 * lat)::INT AS cell_y,
        floor(100 * lon)::INT AS cell_x,
        count(*) AS accidents,
        coalesce(sum(vehicles), 0)::BIGINT AS vehicles
    FROM accidents
    WHERE road IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180 AND (lat <> 0 OR lon <> 0)
    GROUP BY ALL
)
SELECT
    road,
    row_number() OVER (
        PARTITION BY road ORDER BY accidents DESC, vehicles DESC, cell_y, cell_x
    )::INT AS spot_rank,
    * EXCLUDE (road)
FROM cells
QUALIFY spot_rank <= 10
