WITH RECURSIVE @as_of@, @clean_bars@, @universe@, @series_bars@,
numbered AS (
    SELECT "SymbolID", source, "Date", "Open" AS x,
           row_number() OVER (PARTITION BY "SymbolID", source ORDER BY "Date") AS rn
    FROM series_bars
),
-- y<c>: exponential average of the open with centre of mass c; g: nulls since
-- the last price; s<f>: signal line (centre of mass 9) of y<f> - y<next>.
e AS (
    SELECT "SymbolID", source, rn, "Date", x AS y2, x AS y5, x AS y20, x AS y60, x AS y250, x AS y1000, 0 AS g, CASE WHEN x IS NULL THEN NULL ELSE CAST(0 AS DOUBLE) END AS s2, CASE WHEN x IS NULL THEN NULL ELSE CAST(0 AS DOUBLE) END AS s5, CASE WHEN x IS NULL THEN NULL ELSE CAST(0 AS DOUBLE) END AS s20, CASE WHEN x IS NULL THEN NULL ELSE CAST(0 AS DOUBLE) END AS s60, CASE WHEN x IS NULL THEN NULL ELSE CAST(0 AS DOUBLE) END AS s250
    FROM numbered WHERE rn = 1
    UNION ALL
    SELECT n."SymbolID", n.source, n.rn, n."Date",
        CASE WHEN n.x IS NULL THEN e.y2 WHEN e.y2 IS NULL THEN n.x ELSE (pow(1.0 - (1.0 / 3.0), e.g + 1) * e.y2 + (1.0 / 3.0) * n.x) / (pow(1.0 - (1.0 / 3.0), e.g + 1) + (1.0 / 3.0)) END,
        CASE WHEN n.x IS NULL THEN e.y5 WHEN e.y5 IS NULL THEN n.x ELSE (pow(1.0 - (1.0 / 6.0), e.g + 1) * e.y5 + (1.0 / 6.0) * n.x) / (pow(1.0 - (1.0 / 6.0), e.g + 1) + (1.0 / 6.0)) END,
        CASE WHEN n.x IS NULL THEN e.y20 WHEN e.y20 IS NULL THEN n.x ELSE (pow(1.0 - (1.0 / 21.0), e.g + 1) * e.y20 + (1.0 / 21.0) * n.x) / (pow(1.0 - (1.0 / 21.0), e.g + 1) + (1.0 / 21.0)) END,
        CASE WHEN n.x IS NULL THEN e.y60 WHEN e.y60 IS NULL THEN n.x ELSE (pow(1.0 - (1.0 / 61.0), e.g + 1) * e.y60 + (1.0 / 61.0) * n.x) / (pow(1.0 - (1.0 / 61.0), e.g + 1) + (1.0 / 61.0)) END,
        CASE WHEN n.x IS NULL THEN e.y250 WHEN e.y250 IS NULL THEN n.x ELSE (pow(1.0 - (1.0 / 251.0), e.g + 1) * e.y250 + (1.0 / 251.0) * n.x) / (pow(1.0 - (1.0 / 251.0), e.g + 1) + (1.0 / 251.0)) END,
        CASE WHEN n.x IS NULL THEN e.y1000 WHEN e.y1000 IS NULL THEN n.x ELSE (pow(1.0 - (1.0 / 1001.0), e.g + 1) * e.y1000 + (1.0 / 1001.0) * n.x) / (pow(1.0 - (1.0 / 1001.0), e.g + 1) + (1.0 / 1001.0)) END,
        CASE WHEN n.x IS NULL AND e.y2 IS NOT NULL THEN e.g + 1 ELSE 0 END,
        CASE WHEN ((CASE WHEN n.x IS NULL THEN e.y2 WHEN e.y2 IS NULL THEN n.x ELSE (pow(1.0 - (1.0 / 3.0), e.g + 1) * e.y2 + (1.0 / 3.0) * n.x) / (pow(1.0 - (1.0 / 3.0), e.g + 1) + (1.0 / 3.0)) END) - (CASE WHEN n.x IS NULL THEN e.y5 WHEN e.y5 IS NULL THEN n.x ELSE (pow(1.0 - (1.0 / 6.0), e.g + 1) * e.y5 + (1.0 / 6.0) * n.x) / (pow(1.0 - (1.0 / 6.0), e.g + 1) + (1.0 / 6.0)) END)) IS NULL THEN e.s2 WHEN e.s2 IS NULL THEN ((CASE WHEN n.x IS NULL THEN e.y2 WHEN e.y2 IS NULL THEN n.x ELSE (pow(1.0 - (1.0 / 3.0), e.g + 1) * e.y2 + (1.0 / 3.0) * n.x) / (pow(1.0 - (1.0 / 3.0), e.g + 1) + (1.0 / 3.0)) END) - (CASE WHEN n.x IS NULL THEN e.y5 WHEN e.y5 IS NULL THEN n.x ELSE (pow(1.0 - (1.0 / 6.0), e.g + 1) * e.y5 + (1.0 / 6.0) * n.x) / (pow(1.0 - (1.0 / 6.0), e.g + 1) + (1.0 / 6.0)) END)) ELSE 0.9 * e.s2 + 0.1 * ((CASE WHEN n.x IS NULL THEN e.y2 WHEN e.y2 IS NULL THEN n.x ELSE (pow(1.0 - (1.0 / 3.0), e.g + 1) * e.y2 + (1.0 / 3.0) * n.x) / (pow(1.0 - (1.0 / 3.0), e.g + 1) + (1.0 / 3.0)) END) - (CASE WHEN n.x IS NULL THEN e.y5 WHEN e.y5 IS NULL THEN n.x ELSE (pow(1.0 - (1.0 / 6.0), e.g + 1) * e.y5 + (1.0 / 6.0) * n.x) / (pow(1.0 - (1.0 / 6.0), e.g + 1) + (1.0 / 6.0)) END)) END,
        CASE WHEN ((CASE WHEN n.x IS NULL THEN e.y5 WHEN e.y5 IS NULL THEN n.x ELSE (pow(1.0 - (1.0 / 6.0), e.g + 1) * e.y5 + (1.0 / 6.0) * n.x) / (pow(1.0 - (1.0 / 6.0), e.g + 1) + (1.0 / 6.0)) END) - (CASE WHEN n.x IS NULL THEN e.y20 WHEN e.y20 IS NULL THEN n.x ELSE (pow(1.0 - (1.0 / 21.0), e.g + 1) * e.y20 + (1.0 / 21.0) * n.x) / (pow(1.0 - (1.0 / 21.0), e.g + 1) + (1.0 / 21.0)) END)) IS NULL THEN e.s5 WHEN e.s5 IS NULL THEN ((CASE WHEN n.x IS NULL THEN e.y5 WHEN e.y5 IS NULL THEN n.x ELSE (pow(1.0 - (1.0 / 6.0), e.g + 1) * e.y5 + (1.0 / 6.0) * n.x) / (pow(1.0 - (1.0 / 6.0), e.g + 1) + (1.0 / 6.0)) END) - (CASE WHEN n.x IS NULL THEN e.y20 WHEN e.y20 IS NULL THEN n.x ELSE (pow(1.0 - (1.0 / 21.0), e.g + 1) * e.y20 + (1.0 / 21.0) * n.x) / (pow(1.0 - (1.0 / 21.0), e.g + 1) + (1.0 / 21.0)) END)) ELSE 0.9 * e.s5 + 0.1 * ((CASE WHEN n.x IS NULL THEN e.y5 WHEN e.y5 IS NULL THEN n.x ELSE (pow(1.0 - (1.0 / 6.0), e.g + 1) * e.y5 + (1.0 / 6.0) * n.x) / (pow(1.0 - (1.0 / 6.0), e.g + 1) + (1.0 / 6.0)) END) - (CASE WHEN n.x IS NULL THEN e.y20 WHEN e.y20 IS NULL THEN n.x ELSE (pow(1.0 - (1.0 / 21.0), e.g + 1) * e.y20 + (1.0 / 21.0) * n.x) / (pow(1.0 - (1.0 / 21.0), e.g + 1) + (1.0 / 21.0)) END)) END,
        CASE WHEN ((CASE WHEN n.x IS NULL THEN e.y20 WHEN e.y20 IS NULL THEN n.x ELSE (pow(1.0 - (1.0 / 21.0), e.g + 1) * e.y20 + (1.0 / 21.0) * n.x) / (pow(1.0 - (1.0 / 21.0), e.g + 1) + (1.0 / 21.0)) END) - (CASE WHEN n.x IS NULL THEN e.y60 WHEN e.y60 IS NULL THEN n.x ELSE (pow(1.0 - (1.0 / 61.0), e.g + 1) * e.y60 + (1.0 / 61.0) * n.x) / (pow(1.0 - (1.0 / 61.0), e.g + 1) + (1.0 / 61.0)) END)) IS NULL THEN e.s20 WHEN e.s20 IS NULL THEN ((CASE WHEN n.x IS NULL THEN e.y20 WHEN e.y20 IS NULL THEN n.x ELSE (pow(1.0 - (1.0 / 21.0), e.g + 1) * e.y20 + (1.0 / 21.0) * n.x) / (pow(1.0 - (1.0 / 21.0), e.g + 1) + (1.0 / 21.0)) END) - (CASE WHEN n.x IS NULL THEN e.y60 WHEN e.y60 IS NULL THEN n.x ELSE (pow(1.0 - (1.0 / 61.0), e.g + 1) * e.y60 + (1.0 / 61.0) * n.x) / (pow(1.0 - (1.0 / 61.0), e.g + 1) + (1.0 / 61.0)) END)) ELSE 0.9 * e.s20 + 0.1 * ((CASE WHEN n.x IS NULL THEN e.y20 WHEN e.y20 IS NULL THEN n.x ELSE (pow(1.0 - (1.0 / 21.0), e.g + 1) * e.y20 + (1.0 / 21.0) * n.x) / (pow(1.0 - (1.0 / 21.0), e.g + 1) + (1.0 / 21.0)) END) - (CASE WHEN n.x IS NULL THEN e.y60 WHEN e.y60 IS NULL THEN n.x ELSE (pow(1.0 - (1.0 / 61.0), e.g + 1) * e.y60 + (1.0 / 61.0) * n.x) / (pow(1.0 - (1.0 / 61.0), e.g + 1) + (1.0 / 61.0)) END)) END,
        CASE WHEN ((CASE WHEN n.x IS NULL THEN e.y60 WHEN e.y60 IS NULL THEN n.x ELSE (pow(1.0 - (1.0 / 61.0), e.g + 1) * e.y60 + (1.0 / 61.0) * n.x) / (pow(1.0 - (1.0 / 61.0), e.g + 1) + (1.0 / 61.0)) END) - (CASE WHEN n.x IS NULL THEN e.y250 WHEN e.y250 IS NULL THEN n.x ELSE (pow(1.0 - (1.0 / 251.0), e.g + 1) * e.y250 + (1.0 / 251.0) * n.x) / (pow(1.0 - (1.0 / 251.0), e.g + 1) + (1.0 / 251.0)) END)) IS NULL THEN e.s60 WHEN e.s60 IS NULL THEN ((CASE WHEN n.x IS NULL THEN e.y60 WHEN e.y60 IS NULL THEN n.x ELSE (pow(1.0 - (1.0 / 61.0), e.g + 1) * e.y60 + (1.0 / 61.0) * n.x) / (pow(1.0 - (1.0 / 61.0), e.g + 1) + (1.0 / 61.0)) END) - (CASE WHEN n.x IS NULL THEN e.y250 WHEN e.y250 IS NULL THEN n.x ELSE (pow(1.0 - (1.0 / 251.0), e.g + 1) * e.y250 + (1.0 / 251.0) * n.x) / (pow(1.0 - (1.0 / 251.0), e.g + 1) + (1.0 / 251.0)) END)) ELSE 0.9 * e.s60 + 0.1 * ((CASE WHEN n.x IS NULL THEN e.y60 WHEN e.y60 IS NULL THEN n.x ELSE (pow(1.0 - (1.0 / 61.0), e.g + 1) * e.y60 + (1.0 / 61.0) * n.x) / (pow(1.0 - (1.0 / 61.0), e.g + 1) + (1.0 / 61.0)) END) - (CASE WHEN n.x IS NULL THEN e.y250 WHEN e.y250 IS NULL THEN n.x ELSE (pow(1.0 - (1.0 / 251.0), e.g + 1) * e.y250 + (1.0 / 251.0) * n.x) / (pow(1.0 - (1.0 / 251.0), e.g + 1) + (1.0 / 251.0)) END)) END,
        CASE WHEN ((CASE WHEN n.x IS NULL THEN e.y250 WHEN e.y250 IS NULL THEN n.x ELSE (pow(1.0 - (1.0 / 251.0), e.g + 1) * e.y250 + (1.0 / 251.0) * n.x) / (pow(1.0 - (1.0 / 251.0), e.g + 1) + (1.0 / 251.0)) END) - (CASE WHEN n.x IS NULL THEN e.y1000 WHEN e.y1000 IS NULL THEN n.x ELSE (pow(1.0 - (1.0 / 1001.0), e.g + 1) * e.y1000 + (1.0 / 1001.0) * n.x) / (pow(1.0 - (1.0 / 1001.0), e.g + 1) + (1.0 / 1001.0)) END)) IS NULL THEN e.s250 WHEN e.s250 IS NULL THEN ((CASE WHEN n.x IS NULL THEN e.y250 WHEN e.y250 IS NULL THEN n.x ELSE (pow(1.0 - (1.0 / 251.0), e.g + 1) * e.y250 + (1.0 / 251.0) * n.x) / (pow(1.0 - (1.0 / 251.0), e.g + 1) + (1.0 / 251.0)) END) - (CASE WHEN n.x IS NULL THEN e.y1000 WHEN e.y1000 IS NULL THEN n.x ELSE (pow(1.0 - (1.0 / 1001.0), e.g + 1) * e.y1000 + (1.0 / 1001.0) * n.x) / (pow(1.0 - (1.0 / 1001.0), e.g + 1) + (1.0 / 1001.0)) END)) ELSE 0.9 * e.s250 + 0.1 * ((CASE WHEN n.x IS NULL THEN e.y250 WHEN e.y250 IS NULL THEN n.x ELSE (pow(1.0 - (1.0 / 251.0), e.g + 1) * e.y250 + (1.0 / 251.0) * n.x) / (pow(1.0 - (1.0 / 251.0), e.g + 1) + (1.0 / 251.0)) END) - (CASE WHEN n.x IS NULL THEN e.y1000 WHEN e.y1000 IS NULL THEN n.x ELSE (pow(1.0 - (1.0 / 1001.0), e.g + 1) * e.y1000 + (1.0 / 1001.0) * n.x) / (pow(1.0 - (1.0 / 1001.0), e.g + 1) + (1.0 / 1001.0)) END)) END
    FROM e JOIN numbered n ON n."SymbolID" = e."SymbolID" AND n.source = e.source AND n.rn = e.rn + 1
),
hist AS (
    SELECT "SymbolID", "Date",
    y2 - y5 - s2 AS h2,
    y5 - y20 - s5 AS h5,
    y20 - y60 - s20 AS h20,
    y60 - y250 - s60 AS h60,
    y250 - y1000 - s250 AS h250
    FROM e
)
SELECT "Date", "SymbolID", 9 AS "AttributeID", CAST(substr(name, 2) AS INTEGER) AS "Horizon",
       "Value"
FROM (UNPIVOT hist ON h2, h5, h20, h60, h250 INTO NAME name VALUE "Value"), keep_from
WHERE "Date" >= keep_from.d
