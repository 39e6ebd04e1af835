WITH p AS (
  SELECT * FROM load_profiles WHERE keys > 0 AND groups > 0 AND periods > 0
),
gen AS (
  SELECT p.profile_id, CAST(n AS INTEGER) AS period, 'requestGroup' || CAST(g AS VARCHAR) AS request_group,
         'key' || CAST(k AS VARCHAR) AS client_key, p.start_ms + n * p.period_ms AS event_ms,
         CAST(('0x' || substr(md5(CAST(p.salt AS VARCHAR) || ':' || CAST(n AS VARCHAR) || ':' || CAST(g AS VARCHAR) || ':' || CAST(k AS VARCHAR)), 1, 8))::BIGINT % p.max_hits + 1 AS BIGINT) AS hits
  FROM p, range(p.periods) AS rn(n), range(1, p.groups + 1) AS rg(g), range(1, p.keys + 1) AS rk(k)
)
SELECT profile_id, period, request_group, client_key, event_ms, hits FROM gen
