-- Route-row count per configured and measured chart.
WITH a AS ({{route_chart_assignment}}), mt AS ({{measurement_table}})
SELECT c.chart_test_name, (SELECT count(*) FROM a WHERE a.chart_test_name = c.chart_test_name) AS route_rows
FROM chart_config c
WHERE c.chart_test_name IN (SELECT chart_test_name FROM mt)
