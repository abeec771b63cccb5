-- Limit lines and y range of each panel under both scaling modes.
WITH ps AS ({{panel_summary}})
SELECT chart_test_name, spc_chart_subset, 'auto' AS scale, up_control_lmt AS upper_line,
       centerline AS center_line, CAST(NULL AS DOUBLE) AS y_min, CAST(NULL AS DOUBLE) AS y_max
FROM ps
UNION ALL
SELECT chart_test_name, spc_chart_subset, 'upper_limit', up_control_lmt, centerline, 0.0,
       2 * up_control_lmt
FROM ps
