-- Three-line title of each panel.
WITH ps AS ({{panel_summary}})
SELECT chart_test_name, spc_chart_subset, coalesce(resist, '') || ' - ' || coalesce(spc_chart_subset, '') || '<br>' || coalesce(monitor_set_name, '') || ' ' || coalesce(chart_test_name, '') || '<br>' || coalesce(measurement_set_name, '') AS title FROM ps
