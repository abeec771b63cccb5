-- Entity rows whose time differs from their session's.
SELECT e.spcs_id, e.entity, e.data_collection_time AS entity_time, s.data_collection_time AS session_time,
       date_diff('microsecond', s.data_collection_time, e.data_collection_time) AS diff_us
FROM spc_entity e JOIN spc_session s ON s.spcs_id = e.spcs_id
WHERE e.data_collection_time IS DISTINCT FROM s.data_collection_time
