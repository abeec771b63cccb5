-- Plotted points with panel data: valid rows only, auto y scale.
WITH mt AS ({{measurement_table}}),
o AS (SELECT *, row_number() OVER (ORDER BY entity NULLS FIRST, entity_data_collect_date NULLS FIRST, foup_slot NULLS LAST, spcs_id NULLS FIRST, measurement_set_name NULLS FIRST, chart_id NULLS FIRST, chart_point_seq NULLS FIRST, measurement_id NULLS FIRST, lot NULLS FIRST, spc_operation NULLS FIRST, route NULLS FIRST, lot_data_collect_date NULLS FIRST) AS row_pos FROM mt),
co AS (SELECT chart_test_name, CAST(row_number() OVER (ORDER BY min(row_pos)) AS INTEGER) AS chart_order
       FROM o WHERE chart_test_name IS NOT NULL GROUP BY chart_test_name),
so AS (SELECT spc_chart_subset, CAST(row_number() OVER (ORDER BY min(row_pos)) AS INTEGER) AS subset_order
       FROM o WHERE spc_chart_subset IS NOT NULL GROUP BY spc_chart_subset),
rows AS (SELECT * FROM o WHERE chart_test_name IS NOT NULL AND spc_chart_subset IS NOT NULL AND valid = 'Y'),
ps AS (SELECT chart_test_name, spc_chart_subset,
              arg_max_null(monitor_set_name, row_pos) AS monitor_set_name,
              arg_max_null(measurement_set_name, row_pos) AS measurement_set_name,
              arg_max_null(resist, row_pos) AS resist,
              arg_max_null(up_control_lmt, row_pos) AS up_control_lmt,
              arg_max_null(centerline, row_pos) AS centerline
       FROM rows GROUP BY chart_test_name, spc_chart_subset),
panel AS (SELECT chart_test_name, spc_chart_subset, coalesce(resist, '') || ' - ' || coalesce(spc_chart_subset, '') || '<br>' || coalesce(monitor_set_name, '') || ' ' || coalesce(chart_test_name, '') || '<br>' || coalesce(measurement_set_name, '') AS title,
                 up_control_lmt AS upper_line, centerline AS center_line, CAST(NULL AS DOUBLE) AS y_max
          FROM ps)
SELECT r.chart_test_name, r.spc_chart_subset, co.chart_order, so.subset_order, r.entity, r.spcs_id,
       r.lot, r.chart_point_seq, r.measurement_id, r.plot_time, r.raw_value, r.valid,
       'Date: ' || coalesce(strftime(r.plot_time, '%Y-%m-%d %H:%M:%S'), '') || '<br>LOT: ' || coalesce(r.lot, '') || '<br>ROUTE: ' || coalesce(r.route, '') || '<br>VALUE: ' || coalesce(printf('%.2f', r.raw_value), '') || '<br>FAIL: ' || coalesce(r.fail, '') || '<br>VALID: ' || coalesce(r.valid, '') || '<br>FOUP_SLOT: ' || coalesce(CAST(r.foup_slot AS VARCHAR), '') || '<br>RAW_WAFER3: ' || coalesce(r.raw_wafer3, '') AS label,
       CASE r.valid WHEN 'Y' THEN 'circle' WHEN 'N' THEN 'x' END AS marker,
       p.title, p.upper_line, p.center_line, p.y_max
FROM rows r
JOIN panel p ON p.chart_test_name = r.chart_test_name AND p.spc_chart_subset = r.spc_chart_subset
JOIN co ON co.chart_test_name = r.chart_test_name
JOIN so ON so.spc_chart_subset = r.spc_chart_subset
