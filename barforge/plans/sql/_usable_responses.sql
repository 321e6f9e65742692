usable AS (
    SELECT DISTINCT fetch_id, series_id, fetched_at, payload
    FROM macro_payloads
    WHERE http_status = 200 AND coalesce(json_valid(payload), false)
      AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.observations') = 'ARRAY'
),
versions AS (
    SELECT series_id, fetch_id, fetched_at, CAST(try_strptime(json_extract_string(o, '$.date'), '%Y-%m-%d') AS DATE) AS "Date",
           TRY_CAST(json_extract_string(o, '$.value') AS DOUBLE) AS "Value", pos
    FROM usable, unnest(CAST(json_extract(payload, '$.observations') AS JSON[])) WITH ORDINALITY AS t(o, pos)
),
last_in_response AS (
    SELECT series_id, fetch_id, fetched_at, "Date", "Value"
    FROM versions WHERE "Date" IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY series_id, fetch_id, "Date" ORDER BY pos DESC) = 1
)