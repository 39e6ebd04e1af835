WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY doc_key ORDER BY tick_ms DESC, change_seq DESC) AS rk
  FROM store_changes WHERE tick_ms <= 1709557200000
),
decided AS (SELECT doc_key, op, doc, expires_ms FROM latest WHERE rk = 1),
merged AS (
  SELECT d.doc_key, d.doc, d.expires_ms FROM decided d WHERE d.op = 'upsert'
  UNION ALL
  SELECT s.doc_key, s.doc, s.expires_ms FROM store_docs s
  WHERE NOT EXISTS (SELECT 1 FROM decided d WHERE d.doc_key = s.doc_key)
)
SELECT doc_key, doc, expires_ms FROM merged WHERE expires_ms IS NULL OR expires_ms > 1709557200000
