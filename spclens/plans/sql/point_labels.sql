-- Each measurement row's own hover label and marker.
WITH mt AS ({{measurement_table}})
SELECT spcs_id, chart_point_seq, measurement_id, lot, entity, 'Date: ' || coalesce(strftime(plot_time, '%Y-%m-%d %H:%M:%S'), '') || '<br>LOT: ' || coalesce(lot, '') || '<br>ROUTE: ' || coalesce(route, '') || '<br>VALUE: ' || coalesce(printf('%.2f', raw_value), '') || '<br>FAIL: ' || coalesce(fail, '') || '<br>VALID: ' || coalesce(valid, '') || '<br>FOUP_SLOT: ' || coalesce(CAST(foup_slot AS VARCHAR), '') || '<br>RAW_WAFER3: ' || coalesce(raw_wafer3, '') AS label, CASE valid WHEN 'Y' THEN 'circle' WHEN 'N' THEN 'x' END AS marker
FROM mt
