-- uses: road_map_layers, road_risk_scores, weather_day_profile
-- uses: monthly_vehicles_on_road, vehicle_type_totals
SELECT 'road_map_layers' AS panel, count(*) AS row_count, coalesce(fsum(width), 0) AS measure_sum
FROM road_map_layers
UNION ALL
SELECT 'road_risk_scores', count(*), coalesce(fsum(risk), 0) FROM road_risk_scores
UNION ALL
SELECT 'accidents_csv_load', count(*), coalesce(fsum(vehicles), 0) FROM accidents
UNION ALL
SELECT 'weather_day_profile', count(*), coalesce(fsum(reading), 0) FROM weather_day_profile
UNION ALL
SELECT 'monthly_vehicles_on_road', count(*), coalesce(fsum(vehicles), 0)
FROM monthly_vehicles_on_road
UNION ALL
SELECT 'vehicle_type_totals', count(*), coalesce(fsum(vehicles), 0) FROM vehicle_type_totals
