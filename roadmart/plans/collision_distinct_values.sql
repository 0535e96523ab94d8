-- distinct values, as text, of each descriptive collision_reports column (NULL included)
SELECT DISTINCT 'source_file' AS column_name, CAST(source_file AS VARCHAR) AS value FROM collision_reports
UNION ALL
SELECT DISTINCT 'location' AS column_name, CAST(location AS VARCHAR) AS value FROM collision_reports
UNION ALL
SELECT DISTINCT 'environment' AS column_name, CAST(environment AS VARCHAR) AS value FROM collision_reports
UNION ALL
SELECT DISTINCT 'road_surface' AS column_name, CAST(road_surface AS VARCHAR) AS value FROM collision_reports
UNION ALL
SELECT DISTINCT 'traffic_control' AS column_name, CAST(traffic_control AS VARCHAR) AS value FROM collision_reports
UNION ALL
SELECT DISTINCT 'light' AS column_name, CAST(light AS VARCHAR) AS value FROM collision_reports
UNION ALL
SELECT DISTINCT 'impact_type' AS column_name, CAST(impact_type AS VARCHAR) AS value FROM collision_reports
UNION ALL
SELECT DISTINCT 'pedestrian' AS column_name, CAST(pedestrian AS VARCHAR) AS value FROM collision_reports
UNION ALL
SELECT DISTINCT 'collision_location' AS column_name, CAST(collision_location AS VARCHAR) AS value FROM collision_reports
UNION ALL
SELECT DISTINCT 'collision_classification' AS column_name, CAST(collision_classification AS VARCHAR) AS value FROM collision_reports
UNION ALL
SELECT DISTINCT 'year' AS column_name, CAST(year AS VARCHAR) AS value FROM collision_reports
UNION ALL
SELECT DISTINCT 'control_state' AS column_name, CAST(control_state AS VARCHAR) AS value FROM collision_reports
