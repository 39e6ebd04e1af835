SELECT site,
       CASE WHEN slide_ms IS NULL OR window_ms IS NULL OR slide_ms <= 0 OR window_ms < 1000 OR window_ms % slide_ms <> 0 THEN false ELSE true END AS valid,
       CASE WHEN slide_ms IS NULL OR window_ms IS NULL THEN 'missing'
            WHEN slide_ms <= 0 THEN 'slide'
            WHEN window_ms < 1000 THEN 'short_window'
            WHEN window_ms % slide_ms <> 0 THEN 'not_multiple' END AS reason,
       ':' || replace(replace(replace(url_encode(site), '%20', '+'), '%2A', '*'), '~', '%7E') AS doc_suffix
FROM meter_sites
