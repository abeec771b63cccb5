-- Measurement table: monitor sessions in scope joined to chart points, limits,
-- lots and raw readings, with control zone, resist, cleaned subset, validity
-- and a plot time spread one minute per row within (tool, second, subset).
WITH e AS (
    SELECT spcs_id, entity, data_collection_time
    FROM spc_entity
    WHERE entity LIKE 'T%' AND data_collection_time >= TIMESTAMP '2026-12-02 06:00:00'
), s AS (
    SELECT spcs_id, data_collection_time, monitor_set_name, violation_flag
    FROM spc_session
    WHERE monitor_set_name LIKE '%PRT_BARE.7340.MON' OR monitor_set_name LIKE '%PRT.7340.MON'
), l AS (
    SELECT spcs_id, lot, operation, route, data_collection_time AS lot_time
    FROM spc_lot
    WHERE operation IN ('6120', '6145')
), p AS (
    SELECT spcs_id, measurement_set_name, chart_id, chart_point_seq, limit_id,
           CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
           test_name, spc_chart_category, spc_chart_subset, valid_flag, standard_flag, chart_type
    FROM spc_chart_point
), r AS (
    SELECT spcs_id, measurement_set_name, measurement_id, foup_slot, wafer, wafer3,
           CASE WHEN isnan(value) THEN NULL ELSE value END AS value
    FROM spc_measurement
), lim AS (
    SELECT chart_id, limit_id,
           CASE WHEN isnan(centerline) THEN NULL ELSE centerline END AS c,
           CASE WHEN isnan(lo_control_lmt) THEN NULL ELSE lo_control_lmt END AS lo,
           CASE WHEN isnan(up_control_lmt) THEN NULL ELSE up_control_lmt END AS up
    FROM spc_chart_limit
), j AS (
    SELECT e.spcs_id, s.monitor_set_name, s.violation_flag AS fail, e.entity,
           date_trunc('second', e.data_collection_time) AS entity_data_collect_date,
           l.lot, l.operation AS spc_operation, l.route,
           strftime(l.lot_time, '%Y-%m-%d %H:%M:%S') AS lot_data_collect_date,
           ms.measurement_set_name, ms.parameter_class, p.chart_id, p.chart_point_seq,
           p.value AS chart_value, p.test_name AS chart_test_name, p.chart_type,
           p.spc_chart_category, replace(p.spc_chart_subset, 'PARTICLE_SIZE=', '') AS spc_chart_subset,
           p.valid_flag, p.standard_flag AS std_flag,
           lim.c AS centerline, lim.lo AS lo_control_lmt, lim.up AS up_control_lmt,
           k.measurement_id, r.foup_slot, r.wafer AS raw_wafer, r.wafer3 AS raw_wafer3,
           r.value AS raw_value,
           CASE WHEN lim.c IS NULL THEN -99
                WHEN p.value BETWEEN lim.c - ((lim.c - lim.lo) / 3) AND lim.c THEN -1
                WHEN p.value BETWEEN lim.c AND lim.c + ((lim.up - lim.c) / 3) THEN 1
                WHEN p.value BETWEEN lim.c - (2 * ((lim.c - lim.lo) / 3)) AND lim.c THEN -2
                WHEN p.value BETWEEN lim.c AND lim.c + (2 * ((lim.up - lim.c) / 3)) THEN 2
                WHEN p.value BETWEEN lim.lo AND lim.c - (2 * ((lim.c - lim.lo) / 3)) THEN -3
                WHEN p.value BETWEEN lim.c + (2 * ((lim.up - lim.c) / 3)) AND lim.up THEN 3
                WHEN p.value > lim.up THEN 4
                WHEN p.value < lim.lo THEN -4
                ELSE 999 END AS zone,
           nullif(regexp_extract(p.spc_chart_category, 'RESIST=([^;]+)', 1), '') AS resist,
           CASE WHEN p.valid_flag = 'N' OR p.standard_flag = 'N' THEN 'N' ELSE 'Y' END AS valid
    FROM e
    JOIN s ON s.spcs_id = e.spcs_id AND s.data_collection_time = e.data_collection_time
    JOIN l ON l.spcs_id = e.spcs_id
    JOIN spc_measurement_set ms ON ms.spcs_id = e.spcs_id
    JOIN p ON p.spcs_id = ms.spcs_id AND p.measurement_set_name = ms.measurement_set_name
    LEFT JOIN spc_point_measurement k
      ON k.spcs_id = p.spcs_id AND k.measurement_set_name = p.measurement_set_name
     AND k.chart_id = p.chart_id AND k.chart_point_seq = p.chart_point_seq
    LEFT JOIN r
      ON r.spcs_id = p.spcs_id AND r.measurement_set_name = p.measurement_set_name
     AND r.measurement_id = k.measurement_id
    LEFT JOIN lim ON lim.chart_id = p.chart_id AND lim.limit_id = p.limit_id
)
SELECT spcs_id, monitor_set_name, fail, entity, entity_data_collect_date, lot, spc_operation,
       route, lot_data_collect_date, measurement_set_name, parameter_class, chart_id,
       chart_point_seq, chart_value, chart_test_name, chart_type, spc_chart_category,
       spc_chart_subset, valid_flag, std_flag, centerline, lo_control_lmt, up_control_lmt,
       measurement_id, foup_slot, raw_wafer, raw_wafer3, raw_value, zone, resist, valid,
       entity_data_collect_date + to_minutes(CAST(row_number() OVER (
           PARTITION BY entity, entity_data_collect_date, spc_chart_subset
           ORDER BY entity NULLS FIRST, entity_data_collect_date NULLS FIRST,
                    foup_slot NULLS LAST, spcs_id NULLS FIRST,
                    measurement_set_name NULLS FIRST, chart_id NULLS FIRST,
                    chart_point_seq NULLS FIRST, measurement_id NULLS FIRST, lot NULLS FIRST,
                    spc_operation NULLS FIRST, route NULLS FIRST,
                    lot_data_collect_date NULLS FIRST) - 1 AS BIGINT)) AS plot_time
FROM j
