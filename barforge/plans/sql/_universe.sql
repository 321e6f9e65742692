universe AS (
    SELECT CAST("ID" AS BIGINT) AS "ID", upper(regexp_replace("Symbol", '^\s+|\s+$', '', 'g')) AS ticker,
           "Desc", 'stocks' AS source
    FROM stocks
    UNION ALL
    SELECT CAST("ID" AS BIGINT), upper(regexp_replace("Symbol", '^\s+|\s+$', '', 'g')), "Desc", 'markets'
    FROM markets
)
