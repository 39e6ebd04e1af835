WITH requests AS (
  SELECT event_id, event_type || ':' || CAST(user_id AS VARCHAR) AS key,
         epoch_us(ts) // 1000 - (event_id % 37 - 2) * 3600000 AS event_ms,
         CAST(floor(value) AS BIGINT) % 10 + 1 AS hits,
         epoch_us(ts) // 1000 AS arrival_ms
  FROM events
  WHERE ts IS NOT NULL AND user_id IS NOT NULL AND event_type IS NOT NULL AND value IS NOT NULL
)
SELECT event_id, key, event_ms, hits, arrival_ms FROM requests
