WITH wire AS (
  SELECT replace(replace(replace(url_encode(request_group), '%20', '+'), '%2A', '*'), '~', '%7E') || ':' || replace(replace(replace(url_encode(client_key), '%20', '+'), '%2A', '*'), '~', '%7E') AS key, event_ms, hits,
         coalesce(arrival_ms, event_ms) AS arrival_ms
  FROM gateway_requests
  WHERE request_group IS NOT NULL AND client_key IS NOT NULL AND event_ms IS NOT NULL AND hits IS NOT NULL
),
admitted AS (
  SELECT key, hits, arrival_ms - (((arrival_ms % 2000) + 2000) % 2000) + 2000 AS batch_ms, event_ms
  FROM wire
  WHERE event_ms > arrival_ms - (((arrival_ms % 2000) + 2000) % 2000) + 2000 - 10000
),
counts AS (
  SELECT key, batch_ms + i * 2000 AS tick_ms,
         CAST(sum(CASE WHEN i < 5 THEN hits ELSE 0 END) AS BIGINT) AS count
  FROM admitted CROSS JOIN range(14) AS r(i)
  GROUP BY key, batch_ms + i * 2000
)
SELECT key, tick_ms, count FROM counts
