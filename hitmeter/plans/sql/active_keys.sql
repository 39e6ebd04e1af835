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
valid AS (
  SELECT log_partition, log_offset, msg_key AS key, TRY_CAST(f[1] AS BIGINT) AS event_ms,
         TRY_CAST(f[2] AS BIGINT) AS hits, arrival_ms, batch_ms
  FROM checked WHERE reason IS NULL
),
admitted AS (
  SELECT * FROM valid WHERE event_ms > batch_ms - 10000
)
SELECT DISTINCT key, batch_ms + i * 2000 AS tick_ms, CAST(0 AS BIGINT) AS count
FROM admitted CROSS JOIN range(10) AS r(i)
