SELECT DISTINCT log_partition, log_offset, msg_key AS key, msg_value AS value, arrival_ms
FROM request_log
