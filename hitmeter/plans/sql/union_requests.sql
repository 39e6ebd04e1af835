SELECT DISTINCT 'main' AS source, log_partition, log_offset, msg_key AS key, msg_value AS value, arrival_ms FROM request_log
UNION ALL
SELECT DISTINCT 'edge' AS source, log_partition, log_offset, msg_key AS key, msg_value AS value, arrival_ms FROM edge_log
