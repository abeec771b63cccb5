-- Spread index and plot time of every measurement row.
WITH mt AS ({{measurement_table}})
SELECT spcs_id, measurement_set_name, chart_id, chart_point_seq, measurement_id, lot, entity,
       entity_data_collect_date, spc_chart_subset, foup_slot,
       CAST(date_diff('minute', entity_data_collect_date, plot_time) AS INTEGER) AS spread_index,
       plot_time
FROM mt
