-- exact number of distinct non-NULL values of every collision_reports column
SELECT 'record' AS column_name, COUNT(DISTINCT record) AS approx_distinct FROM collision_reports
UNION ALL
SELECT 'source_file' AS column_name, COUNT(DISTINCT source_file) AS approx_distinct FROM collision_reports
UNION ALL
SELECT 'ingested_at' AS column_name, COUNT(DISTINCT ingested_at) AS approx_distinct FROM collision_reports
UNION ALL
SELECT 'location' AS column_name, COUNT(DISTINCT location) AS approx_distinct FROM collision_reports
UNION ALL
SELECT 'x' AS column_name, COUNT(DISTINCT x) AS approx_distinct FROM collision_reports
UNION ALL
SELECT 'y' AS column_name, COUNT(DISTINCT y) AS approx_distinct FROM collision_reports
UNION ALL
SELECT 'latitude' AS column_name, COUNT(DISTINCT latitude) AS approx_distinct FROM collision_reports
UNION ALL
SELECT 'longitude' AS column_name, COUNT(DISTINCT longitude) AS approx_distinct FROM collision_reports
UNION ALL
SELECT 'date' AS column_name, COUNT(DISTINCT date) AS approx_distinct FROM collision_reports
UNION ALL
SELECT 'time' AS column_name, COUNT(DISTINCT time) AS approx_distinct FROM collision_reports
UNION ALL
SELECT 'environment' AS column_name, COUNT(DISTINCT environment) AS approx_distinct FROM collision_reports
UNION ALL
SELECT 'road_surface' AS column_name, COUNT(DISTINCT road_surface) AS approx_distinct FROM collision_reports
UNION ALL
SELECT 'traffic_control' AS column_name, COUNT(DISTINCT traffic_control) AS approx_distinct FROM collision_reports
UNION ALL
SELECT 'light' AS column_name, COUNT(DISTINCT light) AS approx_distinct FROM collision_reports
UNION ALL
SELECT 'impact_type' AS column_name, COUNT(DISTINCT impact_type) AS approx_distinct FROM collision_reports
UNION ALL
SELECT 'pedestrian' AS column_name, COUNT(DISTINCT pedestrian) AS approx_distinct FROM collision_reports
UNION ALL
SELECT 'collision_location' AS column_name, COUNT(DISTINCT collision_location) AS approx_distinct FROM collision_reports
UNION ALL
SELECT 'collision_classification' AS column_name, COUNT(DISTINCT collision_classification) AS approx_distinct FROM collision_reports
UNION ALL
SELECT 'year' AS column_name, COUNT(DISTINCT year) AS approx_distinct FROM collision_reports
UNION ALL
SELECT 'control_state' AS column_name, COUNT(DISTINCT control_state) AS approx_distinct FROM collision_reports
