SELECT doc_key, tick_ms,
       CAST(count(DISTINCT (op, coalesce(doc, '<null>'))) + 0 AS BIGINT) AS versions,
       CAST(count(*) AS BIGINT) AS writes,
       max(change_seq) AS winning_seq,
       arg_max_null(doc, change_seq) AS winning_doc
FROM store_changes GROUP BY 1, 2
HAVING count(DISTINCT (op, coalesce(doc, '<null>'))) > 1
