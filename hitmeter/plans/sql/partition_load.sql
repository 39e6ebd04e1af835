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
),
per_key AS (
  SELECT log_partition, msg_key, count(*) AS n FROM msgs GROUP BY 1, 2
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY log_partition ORDER BY n DESC, msg_key) AS rk
  FROM per_key WHERE msg_key IS NOT NULL
),
totals AS (
  SELECT log_partition, sum(n) AS messages, count(msg_key) AS distinct_keys FROM per_key GROUP BY 1
)
SELECT t.log_partition, CAST(t.messages AS BIGINT) AS messages, CAST(t.distinct_keys AS BIGINT) AS distinct_keys,
       r.msg_key AS top_key, CAST(coalesce(r.n, 0) AS BIGINT) AS top_key_messages,
       CAST(coalesce(r.n, 0) AS DOUBLE) / t.messages AS top_share
FROM totals t LEFT JOIN ranked r ON r.log_partition = t.log_partition AND r.rk = 1
