-- Distinct charts by the earliest row they occur in.
WITH mt AS ({{measurement_table}}),
o AS (SELECT *, row_number() OVER (ORDER BY entity NULLS FIRST, entity_data_collect_date NULLS FIRST, foup_slot NULLS LAST, spcs_id NULLS FIRST, measurement_set_name NULLS FIRST, chart_id NULLS FIRST, chart_point_seq NULLS FIRST, measurement_id NULLS FIRST, lot NULLS FIRST, spc_operation NULLS FIRST, route NULLS FIRST, lot_data_collect_date NULLS FIRST) AS row_pos FROM mt)
SELECT chart_test_name, CAST(row_number() OVER (ORDER BY min(row_pos)) AS INTEGER) AS chart_order
FROM o WHERE chart_test_name IS NOT NULL GROUP BY chart_test_name
