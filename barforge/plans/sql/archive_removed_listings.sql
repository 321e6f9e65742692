-- The price features of a universe that holds the removed listings alone.
WITH all_markets AS (SELECT * FROM markets),
listed AS (SELECT "ID" FROM stocks UNION SELECT "ID" FROM markets),
last_entries AS (
    SELECT "ID", max_by({'s': "Symbol"}, {'d': snapshot_date, 'e': entry_id}) AS entry
    FROM universe_snapshots WHERE "ID" NOT IN (SELECT "ID" FROM listed) GROUP BY 1
),
gone AS (
    WITH stocks AS (SELECT "ID", entry.s AS "Symbol", NULL AS "Desc" FROM last_entries),
    markets AS (SELECT * FROM all_markets WHERE false)
    SELECT * FROM (@job:price_features@)
)
SELECT * FROM gone
