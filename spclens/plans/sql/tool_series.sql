-- Position of each valid panel row within its tool series.
WITH mt AS ({{measurement_table}}),
rows AS (SELECT * FROM mt WHERE valid = 'Y' AND chart_test_name IS NOT NULL AND spc_chart_subset IS NOT NULL)
SELECT chart_test_name, spc_chart_subset, entity,
       row_number() OVER (PARTITION BY chart_test_name, spc_chart_subset, entity
                          ORDER BY entity NULLS FIRST, entity_data_collect_date NULLS FIRST, foup_slot NULLS LAST, spcs_id NULLS FIRST, measurement_set_name NULLS FIRST, chart_id NULLS FIRST, chart_point_seq NULLS FIRST, measurement_id NULLS FIRST, lot NULLS FIRST, spc_operation NULLS FIRST, route NULLS FIRST, lot_data_collect_date NULLS FIRST, plot_time NULLS FIRST) AS series_pos,
       plot_time, raw_value
FROM rows
