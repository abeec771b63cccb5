-- Summary fields of each panel's last valid row in row order.
WITH mt AS ({{measurement_table}}),
rows AS (SELECT * FROM mt WHERE valid = 'Y' AND chart_test_name IS NOT NULL AND spc_chart_subset IS NOT NULL)
SELECT chart_test_name, spc_chart_subset,
           arg_max_null(monitor_set_name, k) AS monitor_set_name,
           arg_max_null(measurement_set_name, k) AS measurement_set_name,
           arg_max_null(resist, k) AS resist,
           arg_max_null(up_control_lmt, k) AS up_control_lmt,
           arg_max_null(centerline, k) AS centerline
    FROM (SELECT *, row_number() OVER (ORDER BY entity NULLS FIRST, entity_data_collect_date NULLS FIRST, foup_slot NULLS LAST, spcs_id NULLS FIRST, measurement_set_name NULLS FIRST, chart_id NULLS FIRST, chart_point_seq NULLS FIRST, measurement_id NULLS FIRST, lot NULLS FIRST, spc_operation NULLS FIRST, route NULLS FIRST, lot_data_collect_date NULLS FIRST) AS k FROM rows)
    GROUP BY chart_test_name, spc_chart_subset
