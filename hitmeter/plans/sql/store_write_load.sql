WITH marked AS (
  SELECT *, row_number() OVER (PARTITION BY tick_ms, doc_key, op, doc ORDER BY change_seq) AS rn
  FROM store_changes
)
SELECT tick_ms, CAST(count(*) AS BIGINT) AS writes,
       CAST(count(*) FILTER (WHERE op = 'upsert') AS BIGINT) AS upserts,
       CAST(count(*) FILTER (WHERE op = 'delete') AS BIGINT) AS deletes,
       CAST(count(*) FILTER (WHERE rn > 1) AS BIGINT) AS replays,
       CAST(count(DISTINCT doc_key) AS BIGINT) AS distinct_docs
FROM marked GROUP BY 1
