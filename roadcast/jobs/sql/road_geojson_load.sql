SELECT
    feature_id,
    feature ->> '$.properties.ref' AS road_ref,
    feature ->> '$.properties.highway' AS highway,
    feature ->> '$.geometry.type' AS geometry_type,
    CASE geometry_type
        WHEN 'LineString' THEN [TRY_CAST(feature -> '$.geometry.coordinates' AS DOUBLE[][])]
        WHEN 'MultiLineString' THEN TRY_CAST(feature -> '$.geometry.coordinates' AS DOUBLE[][][])
    END AS paths
FROM (SELECT feature_id, TRY_CAST(feature_json AS JSON) AS feature FROM road_features)
WHERE json_type(feature) = 'OBJECT'
