-- NULL count of every collision_reports column over all delivered rows
SELECT 'record' AS column_name, COUNT(*) - COUNT(record) AS null_count, COUNT(*) - COUNT(record) > 0 AS has_nulls FROM collision_reports
UNION ALL
SELECT 'source_file' AS column_name, COUNT(*) - COUNT(source_file) AS null_count, COUNT(*) - COUNT(source_file) > 0 AS has_nulls FROM collision_reports
UNION ALL
SELECT 'ingested_at' AS column_name, COUNT(*) - COUNT(ingested_at) AS null_count, COUNT(*) - COUNT(ingested_at) > 0 AS has_nulls FROM collision_reports
UNION ALL
SELECT 'location' AS column_name, COUNT(*) - COUNT(location) AS null_count, COUNT(*) - COUNT(location) > 0 AS has_nulls FROM collision_reports
UNION ALL
SELECT 'x' AS column_name, COUNT(*) - COUNT(x) AS null_count, COUNT(*) - COUNT(x) > 0 AS has_nulls FROM collision_reports
UNION ALL
SELECT 'y' AS column_name, COUNT(*) - COUNT(y) AS null_count, COUNT(*) - COUNT(y) > 0 AS has_nulls FROM collision_reports
UNION ALL
SELECT 'latitude' AS column_name, COUNT(*) - COUNT(latitude) AS null_count, COUNT(*) - COUNT(latitude) > 0 AS has_nulls FROM collision_reports
UNION ALL
SELECT 'longitude' AS column_name, COUNT(*) - COUNT(longitude) AS null_count, COUNT(*) - COUNT(longitude) > 0 AS has_nulls FROM collision_reports
UNION ALL
SELECT 'date' AS column_name, COUNT(*) - COUNT(date) AS null_count, COUNT(*) - COUNT(date) > 0 AS has_nulls FROM collision_reports
UNION ALL
SELECT 'time' AS column_name, COUNT(*) - COUNT(time) AS null_count, COUNT(*) - COUNT(time) > 0 AS has_nulls FROM collision_reports
UNION ALL
SELECT 'environment' AS column_name, COUNT(*) - COUNT(environment) AS null_count, COUNT(*) - COUNT(environment) > 0 AS has_nulls FROM collision_reports
UNION ALL
SELECT 'road_surface' AS column_name, COUNT(*) - COUNT(road_surface) AS null_count, COUNT(*) - COUNT(road_surface) > 0 AS has_nulls FROM collision_reports
UNION ALL
SELECT 'traffic_control' AS column_name, COUNT(*) - COUNT(traffic_control) AS null_count, COUNT(*) - COUNT(traffic_control) > 0 AS has_nulls FROM collision_reports
UNION ALL
SELECT 'light' AS column_name, COUNT(*) - COUNT(light) AS null_count, COUNT(*) - COUNT(light) > 0 AS has_nulls FROM collision_reports
UNION ALL
SELECT 'impact_type' AS column_name, COUNT(*) - COUNT(impact_type) AS null_count, COUNT(*) - COUNT(impact_type) > 0 AS has_nulls FROM collision_reports
UNION ALL
SELECT 'pedestrian' AS column_name, COUNT(*) - COUNT(pedestrian) AS null_count, COUNT(*) - COUNT(pedestrian) > 0 AS has_nulls FROM collision_reports
UNION ALL
SELECT 'collision_location' AS column_name, COUNT(*) - COUNT(collision_location) AS null_count, COUNT(*) - COUNT(collision_location) > 0 AS has_nulls FROM collision_reports
UNION ALL
SELECT 'collision_classification' AS column_name, COUNT(*) - COUNT(collision_classification) AS null_count, COUNT(*) - COUNT(collision_classification) > 0 AS has_nulls FROM collision_reports
UNION ALL
SELECT 'year' AS column_name, COUNT(*) - COUNT(year) AS null_count, COUNT(*) - COUNT(year) > 0 AS has_nulls FROM collision_reports
UNION ALL
SELECT 'control_state' AS column_name, COUNT(*) - COUNT(control_state) AS null_count, COUNT(*) - COUNT(control_state) > 0 AS has_nulls FROM collision_reports
