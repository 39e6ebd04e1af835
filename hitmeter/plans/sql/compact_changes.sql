WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY doc_key ORDER BY tick_ms DESC, change_seq DESC) AS rk
  FROM store_changes
)
SELECT change_seq, doc_key, tick_ms, op, doc, expires_ms FROM latest WHERE rk = 1
