WITH marked AS (
  SELECT *,
         row_number() OVER (PARTITION BY doc_key, tick_ms, op, doc ORDER BY change_seq) AS rn,
         lag(op) OVER (PARTITION BY doc_key ORDER BY tick_ms, change_seq) AS prev_op,
         lag(expires_ms) OVER (PARTITION BY doc_key ORDER BY tick_ms, change_seq) AS prev_exp,
         row_number() OVER (PARTITION BY doc_key ORDER BY tick_ms, change_seq) AS pos
  FROM store_changes
)
SELECT change_seq, doc_key, tick_ms,
       CASE WHEN rn > 1 THEN 'replay' ELSE 'absent_delete' END AS kind
FROM marked
WHERE rn > 1 OR (op = 'delete' AND (pos = 1 OR prev_op = 'delete' OR prev_exp <= tick_ms))
