-- uses: province_sides
WITH inside AS (
    SELECT accident_id, province_id
    FROM accidents
    JOIN province_sides ON least(y1, y2) <= lat AND lat < greatest(y1, y2)
    GROUP BY ALL
    HAVING count_if(lon < x1 + (x2 - x1) * (lat - y1) / (y2 - y1)) % 2 = 1
), lowest AS (
    SELECT accident_id, min(province_id) AS province_id FROM inside GROUP BY ALL
)
SELECT
    accident_id,
    province_id,
    provinces.province AS located_province,
    provinces.province = accidents.province AS agrees
FROM accidents
LEFT JOIN lowest USING (accident_id)
LEFT JOIN provinces USING (province_id)
