WITH @universe@
SELECT ticker, count(*) AS ids, min("ID") AS min_id, max("ID") AS max_id
FROM universe
WHERE ticker IS NOT NULL
GROUP BY ticker
HAVING count(*) >= 2
