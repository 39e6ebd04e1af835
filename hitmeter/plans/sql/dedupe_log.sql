SELECT DISTINCT log_partition, log_offset, msg_key, msg_value, arrival_ms FROM request_log
