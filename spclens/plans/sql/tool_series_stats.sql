-- Points, mean, range and last value per tool series of valid rows.
WITH mt AS ({{measurement_table}}),
rows AS (SELECT * FROM mt WHERE valid = 'Y' AND chart_test_name IS NOT NULL AND spc_chart_subset IS NOT NULL),
o AS (SELECT *, row_number() OVER (ORDER BY entity NULLS FIRST, entity_data_collect_date NULLS FIRST, foup_slot NULLS LAST, spcs_id NULLS FIRST, measurement_set_name NULLS FIRST, chart_id NULLS FIRST, chart_point_seq NULLS FIRST, measurement_id NULLS FIRST, lot NULLS FIRST, spc_operation NULLS FIRST, route NULLS FIRST, lot_data_collect_date NULLS FIRST) AS k FROM rows)
SELECT chart_test_name, spc_chart_subset, entity, count(*) AS points, count(raw_value) AS n,
       avg(raw_value) AS mean, min(raw_value) AS min_value, max(raw_value) AS max_value,
       arg_max_null(raw_value, k) AS last_value
FROM o GROUP BY chart_test_name, spc_chart_subset, entity
