WITH landed AS (
    SELECT DISTINCT fetch_id, fetched_at, "Symbol", "Date",
           CASE WHEN lower(CAST("Open" AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE "Open" END AS "Open",
           CASE WHEN lower(CAST("High" AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE "High" END AS "High",
           CASE WHEN lower(CAST("Low" AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE "Low" END AS "Low",
           CASE WHEN lower(CAST("Close" AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE "Close" END AS "Close",
           "Volume",
           CASE WHEN lower(CAST("Dividends" AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE "Dividends" END AS "Dividends",
           CASE WHEN lower(CAST("Splits" AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE "Splits" END AS "Splits",
           CASE WHEN regexp_matches("Date", '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(substr("Date", 1, 10), '%Y-%m-%d') AS DATE) END AS day
    FROM price_bars
),
latest AS (
    SELECT *, count(*) OVER (PARTITION BY "Symbol", day) AS versions
    FROM (SELECT * FROM landed WHERE day IS NOT NULL
          QUALIFY rank() OVER (PARTITION BY "Symbol", day ORDER BY fetched_at DESC, fetch_id DESC) = 1)
)
SELECT * EXCLUDE (day), 'date' AS reason FROM landed WHERE day IS NULL
UNION ALL
SELECT * EXCLUDE (day, versions), 'conflict' FROM latest WHERE versions > 1
