parsed AS (
    SELECT *,
           CASE WHEN regexp_matches("Date", '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(substr("Date", 1, 10), '%Y-%m-%d') AS DATE) END AS "Day"
    FROM price_bars
),
latest_time AS (
    SELECT "Symbol", "Day", max(fetched_at) AS t
    FROM parsed WHERE "Day" IS NOT NULL
    GROUP BY 1, 2
),
latest_fetch AS (
    SELECT p."Symbol", p."Day", l.t, max(p.fetch_id) AS f
    FROM parsed p JOIN latest_time l
      ON p."Symbol" = l."Symbol" AND p."Day" = l."Day" AND p.fetched_at = l.t
    GROUP BY 1, 2, 3
),
latest_rows AS (
    SELECT DISTINCT p."Symbol", p."Day", p."Date" AS text, p."Open", p."High", p."Low", p."Close",
           p."Volume", p."Dividends", p."Splits", p.fetch_id, p.fetched_at
    FROM parsed p JOIN latest_fetch l
      ON p."Symbol" = l."Symbol" AND p."Day" = l."Day" AND p.fetched_at = l.t AND p.fetch_id = l.f
),
clean_bars AS (
    SELECT "Symbol", "Day" AS "Date",
           CASE WHEN lower(CAST("Open" AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE "Open" END AS "Open",
           CASE WHEN lower(CAST("High" AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE "High" END AS "High",
           CASE WHEN lower(CAST("Low" AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE "Low" END AS "Low",
           CASE WHEN lower(CAST("Close" AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE "Close" END AS "Close",
           "Volume", "Dividends", "Splits", fetch_id, fetched_at
    FROM latest_rows
    QUALIFY count(*) OVER (PARTITION BY "Symbol", "Day") = 1
)
