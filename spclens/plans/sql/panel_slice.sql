-- One chart panel for another date and tool pattern: valid rows, range from the upper limit.
WITH mt AS ({{measurement_table; 'T%' -> 'TC%'; 2026-12-02 -> 2026-11-15}}),
o AS (SELECT *, row_number() OVER (ORDER BY entity NULLS FIRST, entity_data_collect_date NULLS FIRST, foup_slot NULLS LAST, spcs_id NULLS FIRST, measurement_set_name NULLS FIRST, chart_id NULLS FIRST, chart_point_seq NULLS FIRST, measurement_id NULLS FIRST, lot NULLS FIRST, spc_operation NULLS FIRST, route NULLS FIRST, lot_data_collect_date NULLS FIRST) AS row_pos FROM mt),
rows AS (SELECT * FROM o WHERE chart_test_name = '7340B31A820DFX' AND spc_chart_subset = '0.045UM' AND valid = 'Y'),
ps AS (SELECT chart_test_name, spc_chart_subset,
              arg_max_null(monitor_set_name, row_pos) AS monitor_set_name,
              arg_max_null(measurement_set_name, row_pos) AS measurement_set_name,
              arg_max_null(resist, row_pos) AS resist,
              arg_max_null(up_control_lmt, row_pos) AS up_control_lmt,
              arg_max_null(centerline, row_pos) AS centerline
       FROM rows GROUP BY chart_test_name, spc_chart_subset)
SELECT r.entity, r.spcs_id, r.lot, r.chart_point_seq, r.measurement_id, r.plot_time, r.raw_value, r.valid,
       'Date: ' || coalesce(strftime(r.plot_time, '%Y-%m-%d %H:%M:%S'), '') || '<br>LOT: ' || coalesce(r.lot, '') || '<br>ROUTE: ' || coalesce(r.route, '') || '<br>VALUE: ' || coalesce(printf('%.2f', r.raw_value), '') || '<br>FAIL: ' || coalesce(r.fail, '') || '<br>VALID: ' || coalesce(r.valid, '') || '<br>FOUP_SLOT: ' || coalesce(CAST(r.foup_slot AS VARCHAR), '') || '<br>RAW_WAFER3: ' || coalesce(r.raw_wafer3, '') AS label,
       CASE r.valid WHEN 'Y' THEN 'circle' WHEN 'N' THEN 'x' END AS marker,
       (SELECT coalesce(resist, '') || ' - ' || coalesce(spc_chart_subset, '') || '<br>' || coalesce(monitor_set_name, '') || ' ' || coalesce(chart_test_name, '') || '<br>' || coalesce(measurement_set_name, '') FROM ps) AS title,
       (SELECT up_control_lmt FROM ps) AS upper_line, (SELECT centerline FROM ps) AS center_line,
       CAST(0 AS DOUBLE) AS y_min, (SELECT 2 * up_control_lmt FROM ps) AS y_max
FROM rows r
