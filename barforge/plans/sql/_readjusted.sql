latest AS (
    SELECT "Symbol", max({'t': fetched_at, 'f': fetch_id}) AS latest FROM price_bars GROUP BY 1
),
fetched_days AS (
    SELECT "Symbol", "Day", {'t': fetched_at, 'f': fetch_id} AS fetch, count(*) = 1 AS single, any_value("Close") AS close
    FROM (SELECT DISTINCT * FROM parsed WHERE "Day" IS NOT NULL) GROUP BY ALL
),
common AS (
    SELECT d."Symbol", d.fetch, d."Day", l.close / d.close AS ratio
    FROM fetched_days d JOIN latest USING ("Symbol")
    JOIN fetched_days l ON l."Symbol" = d."Symbol" AND l."Day" = d."Day" AND l.fetch = latest.latest
    WHERE d.single AND l.single AND d.close > 0 AND isfinite(d.close) AND l.close > 0 AND isfinite(l.close)
),
factors AS (
    SELECT b."Symbol", b."Date", CASE WHEN {'t': b.fetched_at, 'f': b.fetch_id} = latest.latest THEN 1.0
               ELSE coalesce(
                   (SELECT min_by(ratio, "Day") FROM common c
                    WHERE c."Symbol" = b."Symbol" AND c.fetch = {'t': b.fetched_at, 'f': b.fetch_id} AND c."Day" > b."Date"),
                   (SELECT max_by(ratio, "Day") FROM common c
                    WHERE c."Symbol" = b."Symbol" AND c.fetch = {'t': b.fetched_at, 'f': b.fetch_id} AND c."Day" < b."Date")) END AS factor
    FROM clean_bars b JOIN latest USING ("Symbol")
),
readjusted AS (
    SELECT "Symbol", "Date", "Open" * coalesce(factor, 1) AS "Open", "High" * coalesce(factor, 1) AS "High",
           "Low" * coalesce(factor, 1) AS "Low", "Close" * coalesce(factor, 1) AS "Close", factor, "Dividends", "Splits"
    FROM clean_bars JOIN factors USING ("Symbol", "Date")
)
