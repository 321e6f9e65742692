WITH @usable_responses@,
paired AS (
    SELECT series_id, "Date",
        lag(fetch_id) OVER w AS old_fetch_id, fetch_id AS new_fetch_id,
        lag("Value") OVER w AS old_value, "Value" AS new_value
    FROM last_in_response
    WINDOW w AS (PARTITION BY series_id, "Date" ORDER BY fetched_at, fetch_id)
)
SELECT * FROM paired WHERE old_fetch_id IS NOT NULL AND old_value IS DISTINCT FROM new_value
