-- Global position of every measurement row in row order.
WITH mt AS ({{measurement_table}})
SELECT row_number() OVER (ORDER BY entity NULLS FIRST, entity_data_collect_date NULLS FIRST, foup_slot NULLS LAST, spcs_id NULLS FIRST, measurement_set_name NULLS FIRST, chart_id NULLS FIRST, chart_point_seq NULLS FIRST, measurement_id NULLS FIRST, lot NULLS FIRST, spc_operation NULLS FIRST, route NULLS FIRST, lot_data_collect_date NULLS FIRST) AS row_pos, entity, entity_data_collect_date, foup_slot,
       spcs_id, measurement_set_name, chart_id, chart_point_seq, measurement_id, lot
FROM mt
