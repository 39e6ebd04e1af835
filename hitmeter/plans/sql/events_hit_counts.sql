WITH requests AS (
  SELECT event_id, event_type || ':' || CAST(user_id AS VARCHAR) AS key,
         epoch_us(ts) // 1000 - (event_id % 37 - 2) * 3600000 AS event_ms,
         CAST(floor(value) AS BIGINT) % 10 + 1 AS hits,
         epoch_us(ts) // 1000 AS arrival_ms
  FROM events
  WHERE ts IS NOT NULL AND user_id IS NOT NULL AND event_type IS NOT NULL AND value IS NOT NULL
),
stamped AS (SELECT *, arrival_ms - (((arrival_ms % 21600000) + 21600000) % 21600000) + 21600000 AS batch_ms FROM requests),
admitted AS (SELECT * FROM stamped WHERE event_ms > batch_ms - 108000000),
counts AS (
  SELECT key, batch_ms + i * 21600000 AS tick_ms,
         CAST(sum(CASE WHEN i < 5 THEN hits ELSE 0 END) AS BIGINT) AS count
  FROM admitted CROSS JOIN range(14) AS r(i)
  GROUP BY key, batch_ms + i * 21600000
)
SELECT key, tick_ms, count FROM counts
