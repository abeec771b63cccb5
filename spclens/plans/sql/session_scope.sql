-- Entity x lot rows of monitor sessions in scope, exact session-time join.
SELECT e.spcs_id, e.entity, e.data_collection_time, s.monitor_set_name, s.violation_flag,
       l.lot, l.operation, l.route, l.data_collection_time AS lot_collection_time
FROM spc_entity e
JOIN spc_session s ON s.spcs_id = e.spcs_id AND s.data_collection_time = e.data_collection_time
JOIN spc_lot l ON l.spcs_id = e.spcs_id
WHERE e.entity LIKE 'T%' AND e.data_collection_time >= TIMESTAMP '2026-12-02 06:00:00'
  AND (s.monitor_set_name LIKE '%PRT_BARE.7340.MON' OR s.monitor_set_name LIKE '%PRT.7340.MON')
  AND l.operation IN ('6120', '6145')
