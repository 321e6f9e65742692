chosen AS (
    SELECT DISTINCT series_id, fetch_id, payload
    FROM macro_payloads
    WHERE http_status = 200 AND series_id IN ('FEDFUNDS', 'CPIAUCNS', 'UNRATE')
    QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
flat AS (
    SELECT series_id, json_extract_string(o, '$.date') AS date, json_extract_string(o, '$.value') AS value
    FROM chosen, unnest(CAST(json_extract(payload, '$.observations') AS JSON[])) AS t(o)
),
obs AS (
    SELECT series_id, CAST(date AS DATE) AS "Date", CAST(value AS DOUBLE) AS "Value" FROM flat
),
levels AS (
    SELECT "Date", CASE series_id WHEN 'FEDFUNDS' THEN 14 ELSE 16 END AS "AttributeID", 0 AS "Horizon", "Value"
    FROM obs WHERE series_id IN ('FEDFUNDS', 'UNRATE')
),
ratio AS (
    SELECT "Date", 15 AS "AttributeID", 0 AS "Horizon", v AS "Value"
    FROM (
        SELECT "Date", "Value" AS x, lag("Value", 12) OVER (ORDER BY "Date") AS p FROM obs WHERE series_id = 'CPIAUCNS'
    ) q, LATERAL (SELECT CASE WHEN p IS NULL OR x IS NULL THEN NULL WHEN p <> 0 THEN x / p WHEN x > 0 THEN 'inf'::DOUBLE WHEN x < 0 THEN '-inf'::DOUBLE END AS v)
    WHERE v IS NOT NULL
),
base AS (SELECT * FROM levels UNION ALL SELECT * FROM ratio),
changes AS (
    SELECT "Date", "AttributeID" + 3 AS "AttributeID", h AS "Horizon", "Value" - lagged AS "Value"
    FROM (
        SELECT "Date", "AttributeID", "Value", 1 AS h, lag("Value", 1) OVER w AS lagged FROM base WINDOW w AS (PARTITION BY "AttributeID" ORDER BY "Date")
        UNION ALL
        SELECT "Date", "AttributeID", "Value", 3, lag("Value", 3) OVER w FROM base WINDOW w AS (PARTITION BY "AttributeID" ORDER BY "Date")
        UNION ALL
        SELECT "Date", "AttributeID", "Value", 12, lag("Value", 12) OVER w FROM base WINDOW w AS (PARTITION BY "AttributeID" ORDER BY "Date")
        UNION ALL
        SELECT "Date", "AttributeID", "Value", 48, lag("Value", 48) OVER w FROM base WINDOW w AS (PARTITION BY "AttributeID" ORDER BY "Date")
    )
    WHERE "Value" - lagged IS NOT NULL
),
macro_rows AS (SELECT * FROM base UNION ALL SELECT * FROM changes),
cutoff AS (SELECT CAST(d - INTERVAL 20 YEAR AS DATE) AS d FROM as_of),
anchors AS (
    SELECT m.* FROM macro_rows m, cutoff c WHERE m."Date" <= c.d
    QUALIFY row_number() OVER (PARTITION BY "AttributeID" ORDER BY "Horizon" DESC, "Date" DESC) = 1
),
retained AS (
    SELECT DISTINCT * FROM (
        SELECT m.* FROM macro_rows m, cutoff c WHERE m."Date" >= c.d
        UNION ALL
        SELECT * FROM anchors
    )
)
