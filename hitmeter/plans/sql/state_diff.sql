WITH a AS (
WITH latest_a AS (
  SELECT *, row_number() OVER (PARTITION BY doc_key ORDER BY tick_ms DESC, change_seq DESC) AS rk
  FROM store_changes WHERE tick_ms <= 1709556000000
)
SELECT doc_key, doc, expires_ms FROM latest_a
WHERE rk = 1 AND op = 'upsert' AND expires_ms > 1709556000000
), b AS (
WITH latest_b AS (
  SELECT *, row_number() OVER (PARTITION BY doc_key ORDER BY tick_ms DESC, change_seq DESC) AS rk
  FROM store_changes WHERE tick_ms <= 1709556060000
)
SELECT doc_key, doc, expires_ms FROM latest_b
WHERE rk = 1 AND op = 'upsert' AND expires_ms > 1709556060000
)
SELECT coalesce(a.doc_key, b.doc_key) AS doc_key,
       CASE WHEN a.doc_key IS NULL THEN 'added' WHEN b.doc_key IS NULL THEN 'removed' ELSE 'changed' END AS change,
       a.doc AS doc_before, b.doc AS doc_after
FROM a FULL OUTER JOIN b ON a.doc_key = b.doc_key
WHERE a.doc_key IS NULL OR b.doc_key IS NULL OR a.doc IS DISTINCT FROM b.doc
