WITH bounds AS (
  SELECT min(tick_ms) + ((-min(tick_ms)) % 2000 + 2000) % 2000 AS lo, max(tick_ms) AS hi FROM store_changes
),
grid AS (SELECT unnest(range(lo, hi + 1, 2000)) AS t FROM bounds),
docs AS (SELECT DISTINCT doc_key FROM store_changes),
winners AS (
  SELECT doc_key, tick_ms, arg_max_null(op, change_seq) AS op, arg_max_null(doc, change_seq) AS doc,
         arg_max_null(expires_ms, change_seq) AS expires_ms
  FROM store_changes GROUP BY 1, 2
),
probe AS (SELECT g.t, d.doc_key FROM grid g CROSS JOIN docs d),
seen AS (
  SELECT p.t, w.op, w.doc, w.expires_ms
  FROM probe p ASOF JOIN winners w ON p.doc_key = w.doc_key AND w.tick_ms <= p.t
)
SELECT g.t AS tick_ms,
       CAST(count(s.t) AS BIGINT) AS live_docs,
       CAST(coalesce(sum(CAST(regexp_extract(s.doc, '"count":(-?[0-9]+)', 1) AS BIGINT)), 0) AS BIGINT) AS total_count
FROM grid g LEFT JOIN seen s ON s.t = g.t AND s.op = 'upsert' AND s.expires_ms > g.t
GROUP BY 1
