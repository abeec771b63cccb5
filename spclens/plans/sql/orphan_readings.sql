-- Readings no chart point links to.
SELECT r.measurement_id, r.spcs_id, r.measurement_set_name, r.wafer,
       CASE WHEN isnan(r.value) THEN NULL ELSE r.value END AS value
FROM spc_measurement r
WHERE NOT EXISTS (SELECT 1 FROM spc_point_measurement k WHERE k.spcs_id = r.spcs_id
                  AND k.measurement_set_name = r.measurement_set_name AND k.measurement_id = r.measurement_id)
