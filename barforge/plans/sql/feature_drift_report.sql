WITH all_bars AS (SELECT * FROM price_bars),
all_payloads AS (SELECT * FROM macro_payloads),
moment AS (SELECT max(fetched_at) - INTERVAL 1 DAY AS t FROM price_bars),
new_rows AS (
    SELECT * FROM (@job:price_features@) UNION ALL SELECT "Date", NULL, "AttributeID", "Horizon", "Value" FROM (@job:macro_features@)
),
old_rows AS (
    -- The latest date stays, under a ticker that nobody has, so that both refreshes have the same as_of.
    WITH price_bars AS (
        SELECT b.* FROM all_bars b, moment WHERE fetched_at <= t
        UNION ALL (SELECT * REPLACE ('(no listing)' AS "Symbol") FROM all_bars
                   WHERE regexp_matches("Date", '^[0-9]{4}-[0-9]{2}-[0-9]{2}') ORDER BY "Date" DESC LIMIT 1)
    ),
    macro_payloads AS (SELECT p.* FROM all_payloads p, moment WHERE fetched_at <= t)
    SELECT * FROM (@job:price_features@) UNION ALL SELECT "Date", NULL, "AttributeID", "Horizon", "Value" FROM (@job:macro_features@)
),
found AS (
    SELECT "Date", "SymbolID", "AttributeID", "Horizon", count(*) FILTER (fresh) AS in_new, count(*) FILTER (NOT fresh) AS in_old,
           max("Value") FILTER (fresh) AS a, max("Value") FILTER (NOT fresh) AS b
    FROM (SELECT *, true AS fresh FROM new_rows UNION ALL SELECT *, false FROM old_rows) GROUP BY ALL
),
compared AS (
    SELECT *, in_new = 1 AND in_old = 1 AS both_have,
           CASE WHEN isfinite(a) AND isfinite(b) THEN abs(a - b) > 1e-6 * greatest(1, abs(b)) ELSE a IS DISTINCT FROM b END AS differs
    FROM found
)
SELECT "AttributeID", "Horizon", count(*) FILTER (both_have) AS compared, count(*) FILTER (both_have AND differs) AS changed,
       avg(abs(a - b)) FILTER (both_have AND differs AND isfinite(a) AND isfinite(b)) AS mean_change,
       max(abs(a - b)) FILTER (both_have AND differs AND isfinite(a) AND isfinite(b)) AS max_change,
       count(*) FILTER (in_new = 1 AND in_old = 0) AS added, count(*) FILTER (in_new = 0 AND in_old = 1) AS removed
FROM compared GROUP BY ALL
