WITH entries AS (
    SELECT snapshot_date, source, "ID", upper(regexp_replace("Symbol", '^\s+|\s+$', '', 'g')) AS ticker
    FROM universe_snapshots
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, source, "ID" ORDER BY entry_id DESC) = 1
),
nights AS (
    SELECT snapshot_date AS earlier, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS later
    FROM (SELECT DISTINCT snapshot_date FROM universe_snapshots)
),
old AS (SELECT n.later AS snapshot_date, source, "ID", ticker FROM entries JOIN nights n ON snapshot_date = n.earlier WHERE n.later IS NOT NULL),
new AS (SELECT e.* FROM entries e JOIN nights n ON e.snapshot_date = n.later)
SELECT snapshot_date, source, "ID",
       CASE WHEN old.source IS NULL THEN 'added' WHEN new.source IS NULL THEN 'removed' ELSE 'reticker' END AS change,
       old.ticker AS old_ticker, new.ticker AS new_ticker
FROM old FULL JOIN new USING (snapshot_date, source, "ID")
WHERE old.source IS NULL OR new.source IS NULL OR old.ticker IS DISTINCT FROM new.ticker
