-- Each measured chart's configured recipe list.
WITH mt AS ({{measurement_table}})
SELECT m.chart_test_name, coalesce(c.recipes, CAST([] AS VARCHAR[])) AS recipes,
       c.chart_test_name IS NOT NULL AS configured
FROM (SELECT DISTINCT chart_test_name FROM mt WHERE chart_test_name IS NOT NULL) m
LEFT JOIN chart_config c ON c.chart_test_name = m.chart_test_name
