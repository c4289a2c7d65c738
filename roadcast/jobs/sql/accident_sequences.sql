-- uses: accident_feature_matrix
SELECT
    slot_id,
    station_id,
    idx - 24 AS sample_no,
    split_name,
    list(features) OVER (
        PARTITION BY station_id ORDER BY idx ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING
    ) AS x,
    targets AS y
FROM accident_feature_matrix
JOIN usable_slots USING (slot_id, station_id, idx)
QUALIFY len(x) = 24
