SELECT doc_key, count(*) AS ticks, count(*) FILTER (lag IS NULL) AS unwritten,
       avg(lag) AS mean_lag_ms, max(lag) AS max_lag_ms
FROM (
  SELECT doc_key, tick_ms, min(written_ms) - tick_ms AS lag
  FROM store_changes LEFT JOIN store_writes USING (change_seq) GROUP BY doc_key, tick_ms
) GROUP BY doc_key
