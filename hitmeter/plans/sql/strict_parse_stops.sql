WITH msgs AS (
  SELECT DISTINCT log_partition, log_offset, msg_key, msg_value, arrival_ms FROM request_log
),
split_msgs AS (
  SELECT *, string_split(msg_value, ',') AS f FROM msgs
),
checked AS (
  SELECT *,
    CASE
      WHEN msg_key IS NULL THEN 'null_key'
      WHEN msg_value IS NULL THEN 'null_value'
      WHEN len(f) < 2 OR f[1] = '' OR f[2] = '' THEN 'missing_field'
      WHEN NOT regexp_full_match(f[1], '[+-]?[0-9]+') OR NOT regexp_full_match(f[2], '[+-]?[0-9]+') THEN 'not_integer'
      WHEN TRY_CAST(f[1] AS BIGINT) IS NULL OR TRY_CAST(f[2] AS BIGINT) IS NULL THEN 'overflow'
    END AS reason,
    arrival_ms - (((arrival_ms % 2000) + 2000) % 2000) + 2000 AS batch_ms
  FROM split_msgs
),
stops AS (
  SELECT log_partition, min(log_offset) AS stop_offset, arg_min(reason, log_offset) AS reason
  FROM checked WHERE reason IS NOT NULL GROUP BY log_partition
)
SELECT c.log_partition, count(*) FILTER (s.stop_offset IS NULL OR c.log_offset < s.stop_offset) AS parsed, s.stop_offset, s.reason,
       count(*) FILTER (c.log_offset > s.stop_offset) AS unread
FROM checked c LEFT JOIN stops s USING (log_partition)
GROUP BY c.log_partition, s.stop_offset, s.reason
