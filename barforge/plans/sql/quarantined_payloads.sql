SELECT DISTINCT fetch_id, series_id, http_status,
    CASE WHEN http_status <> 200 THEN 'status'
         WHEN NOT coalesce(json_valid(payload), false) THEN 'not_json'
         ELSE 'no_observations' END AS reason
FROM macro_payloads
WHERE http_status <> 200 OR NOT coalesce(json_valid(payload), false)
   OR json_type(payload) <> 'OBJECT' OR coalesce(json_type(payload, '$.observations'), '') <> 'ARRAY'
