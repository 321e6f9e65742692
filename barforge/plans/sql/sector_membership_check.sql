SELECT CAST("ID" AS BIGINT) AS "ID", "Symbol", "SectorID"
FROM stocks
WHERE "SectorID" IS NULL OR "SectorID" NOT IN (SELECT "ID" FROM sectors WHERE "ID" IS NOT NULL)
