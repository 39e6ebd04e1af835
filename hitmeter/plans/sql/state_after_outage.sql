WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY doc_key ORDER BY tick_ms DESC, change_seq DESC) AS rk
  FROM store_changes WHERE tick_ms <= 1709556000000
)
SELECT doc_key, doc, expires_ms FROM latest
WHERE rk = 1 AND op = 'upsert' AND expires_ms > 1709556005000
