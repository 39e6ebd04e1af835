SELECT doc_key, doc, expires_ms, 1709553600000 - expires_ms AS expired_for_ms
FROM store_docs WHERE expires_ms IS NOT NULL AND expires_ms <= 1709553600000
