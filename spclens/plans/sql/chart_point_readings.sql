-- Chart points of existing sets with the raw readings their links name.
SELECT p.spcs_id, p.measurement_set_name, p.chart_id, p.chart_point_seq, k.measurement_id,
       r.foup_slot, r.wafer AS raw_wafer, r.wafer3 AS raw_wafer3,
       CASE WHEN isnan(r.value) THEN NULL ELSE r.value END AS raw_value
FROM spc_chart_point p
JOIN spc_measurement_set ms ON ms.spcs_id = p.spcs_id AND ms.measurement_set_name = p.measurement_set_name
LEFT JOIN spc_point_measurement k
  ON k.spcs_id = p.spcs_id AND k.measurement_set_name = p.measurement_set_name
 AND k.chart_id = p.chart_id AND k.chart_point_seq = p.chart_point_seq
LEFT JOIN spc_measurement r
  ON r.spcs_id = p.spcs_id AND r.measurement_set_name = p.measurement_set_name
 AND r.measurement_id = k.measurement_id
