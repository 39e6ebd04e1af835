WITH ticks AS (
  SELECT unnest(range(min(tick_ms), max(tick_ms) + 1, 2000)) AS tick_ms FROM store_changes
),
grid AS (
  SELECT tick_ms, tick_ms + 1000 AS at_ms, doc_key FROM ticks CROSS JOIN (SELECT DISTINCT doc_key FROM store_changes)
),
changed AS (
  SELECT doc_key, tick_ms AS from_ms, arg_max({'op': op, 'doc': doc, 'expires_ms': expires_ms}, change_seq) AS w
  FROM store_changes GROUP BY doc_key, tick_ms
),
written AS (
  SELECT doc_key, written_ms AS from_ms, arg_max({'op': op, 'doc': doc, 'expires_ms': expires_ms}, write_id) AS w
  FROM store_writes JOIN store_changes USING (change_seq) WHERE written_ms IS NOT NULL GROUP BY doc_key, written_ms
),
compared AS (
  SELECT g.tick_ms, coalesce(c.w.op = 'upsert' AND c.w.expires_ms > at_ms, false) AS is_due, c.w.doc AS due_doc,
         coalesce(s.w.op = 'upsert' AND s.w.expires_ms > at_ms, false) AS is_seen, s.w.doc AS seen_doc
  FROM grid g
  ASOF LEFT JOIN changed c ON g.doc_key = c.doc_key AND g.at_ms >= c.from_ms
  ASOF LEFT JOIN written s ON g.doc_key = s.doc_key AND g.at_ms >= s.from_ms
)
SELECT tick_ms, count(*) FILTER (is_due) AS due, count(*) FILTER (is_due AND NOT is_seen) AS missing,
       count(*) FILTER (is_due AND is_seen AND due_doc IS DISTINCT FROM seen_doc) AS wrong, count(*) FILTER (is_seen AND NOT is_due) AS extra
FROM compared GROUP BY tick_ms
