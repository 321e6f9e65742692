series_bars AS (
    SELECT u."ID" AS "SymbolID", u.source, b."Date", b."Open", b."High", b."Low", b."Close", b."Volume"
    FROM clean_bars b
    JOIN universe u ON b."Symbol" = u.ticker
    CROSS JOIN as_of a
    WHERE b."Date" BETWEEN CAST(a.d - INTERVAL 24 YEAR AS DATE) AND a.d
),
keep_from AS (
    SELECT CAST(d - INTERVAL 20 YEAR AS DATE) AS d FROM as_of
)
