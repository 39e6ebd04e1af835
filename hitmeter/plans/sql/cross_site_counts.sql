WITH latest AS (
  SELECT doc_key, arg_max({'op': op, 'doc': doc, 'expires_ms': expires_ms}, tick_ms::HUGEINT * 1000000000000 + change_seq) AS w
  FROM store_changes WHERE tick_ms <= 1709553604000 GROUP BY doc_key
),
store AS (
  SELECT coalesce(l.doc_key, d.doc_key) AS doc_key, CASE WHEN l.doc_key IS NULL THEN d.doc ELSE l.w.doc END AS doc,
         CASE WHEN l.doc_key IS NULL THEN d.expires_ms ELSE l.w.expires_ms END AS expires_ms
  FROM store_docs d FULL JOIN latest l ON d.doc_key = l.doc_key
  WHERE l.doc_key IS NULL OR l.w.op = 'upsert'
),
counted AS (
  SELECT regexp_replace(doc_key, ':[^:]*$', '') AS key, TRY_CAST(json_extract_string(doc, '$.count') AS BIGINT) AS count
  FROM store WHERE expires_ms IS NULL OR expires_ms > 1709553604000
)
SELECT key, count(*) AS sites, CAST(sum(count) AS BIGINT) AS count, max(count) AS top_site_count
FROM counted WHERE count IS NOT NULL GROUP BY key
