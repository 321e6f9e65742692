WITH @usable_responses@,
latest AS (
    SELECT series_id, fetch_id FROM usable
    QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
obs AS (SELECT l.* FROM last_in_response l JOIN latest USING (series_id, fetch_id)),
months AS (
    SELECT series_id, date_trunc('month', "Date")::DATE AS month, bool_or("Value" IS NOT NULL) AS has_value
    FROM obs GROUP BY 1, 2
),
spans AS (SELECT series_id, min(month) AS first, max(month) AS last FROM months GROUP BY 1),
calendar AS (
    SELECT series_id, CAST(unnest(generate_series(first, last, INTERVAL 1 MONTH)) AS DATE) AS month FROM spans
)
SELECT c.series_id, c.month, 'absent' AS missing
FROM calendar c LEFT JOIN months m USING (series_id, month)
WHERE m.month IS NULL
UNION ALL
SELECT series_id, month, 'null' FROM months WHERE NOT has_value
