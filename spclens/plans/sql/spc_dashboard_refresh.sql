-- Row counts of the five published dashboard tables.
SELECT 'measurement_table' AS table_name, count(*) AS rows FROM ({{measurement_table}})
UNION ALL SELECT 'route_table', count(*) FROM ({{route_table}})
UNION ALL SELECT 'chart_points', count(*) FROM ({{chart_points}})
UNION ALL SELECT 'chart_points_all_upper', count(*) FROM ({{chart_points_all_upper}})
UNION ALL SELECT 'chart_routes', count(*) FROM ({{chart_routes}})
