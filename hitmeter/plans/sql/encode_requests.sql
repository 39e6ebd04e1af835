SELECT request_id, replace(replace(replace(url_encode(request_group), '%20', '+'), '%2A', '*'), '~', '%7E') || ':' || replace(replace(replace(url_encode(client_key), '%20', '+'), '%2A', '*'), '~', '%7E') AS key,
       CAST(event_ms AS VARCHAR) || ',' || CAST(hits AS VARCHAR) AS value,
       coalesce(arrival_ms, event_ms) AS arrival_ms
FROM gateway_requests
WHERE request_group IS NOT NULL AND client_key IS NOT NULL AND event_ms IS NOT NULL AND hits IS NOT NULL
