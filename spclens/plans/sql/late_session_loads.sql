-- Sessions loaded more than 24 hours after collection.
SELECT spcs_id, data_collection_time, load_time,
       CAST(floor(date_diff('microsecond', data_collection_time, load_time) / 1000000) AS BIGINT) AS delay_seconds
FROM spc_session WHERE load_time > data_collection_time + INTERVAL 24 HOUR
