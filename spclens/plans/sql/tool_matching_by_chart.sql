-- Each tool's valid raw values against the other tools of the same panel.
WITH mt AS ({{measurement_table}}),
rows AS (SELECT * FROM mt WHERE valid = 'Y' AND chart_test_name IS NOT NULL
         AND spc_chart_subset IS NOT NULL AND raw_value IS NOT NULL),
tools AS (SELECT DISTINCT chart_test_name, spc_chart_subset, entity FROM rows)
SELECT t.chart_test_name, t.spc_chart_subset, t.entity,
       count(r.raw_value) FILTER (WHERE r.entity IS NOT DISTINCT FROM t.entity) AS n,
       avg(r.raw_value) FILTER (WHERE r.entity IS NOT DISTINCT FROM t.entity) AS mean,
       stddev_samp(r.raw_value) FILTER (WHERE r.entity IS NOT DISTINCT FROM t.entity) AS stddev,
       count(r.raw_value) FILTER (WHERE r.entity IS DISTINCT FROM t.entity) AS others_n,
       avg(r.raw_value) FILTER (WHERE r.entity IS DISTINCT FROM t.entity) AS others_mean,
       stddev_samp(r.raw_value) FILTER (WHERE r.entity IS DISTINCT FROM t.entity) AS others_stddev,
       avg(r.raw_value) FILTER (WHERE r.entity IS NOT DISTINCT FROM t.entity)
         - avg(r.raw_value) FILTER (WHERE r.entity IS DISTINCT FROM t.entity) AS mean_diff
FROM tools t JOIN rows r ON r.chart_test_name = t.chart_test_name AND r.spc_chart_subset = t.spc_chart_subset
GROUP BY t.chart_test_name, t.spc_chart_subset, t.entity
