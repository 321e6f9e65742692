parsed AS (
    SELECT * REPLACE (
               CASE WHEN lower(CAST("Open" AS VARCHAR)) NOT LIKE '%nan' THEN "Open" END AS "Open",
               CASE WHEN lower(CAST("High" AS VARCHAR)) NOT LIKE '%nan' THEN "High" END AS "High",
               CASE WHEN lower(CAST("Low" AS VARCHAR)) NOT LIKE '%nan' THEN "Low" END AS "Low",
               CASE WHEN lower(CAST("Close" AS VARCHAR)) NOT LIKE '%nan' THEN "Close" END AS "Close"),
           CASE WHEN regexp_matches("Date", '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(substr("Date", 1, 10), '%Y-%m-%d') AS DATE) END AS "Day"
    FROM price_bars
)
