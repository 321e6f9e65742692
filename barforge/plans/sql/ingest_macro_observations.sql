WITH @usable_responses@,
latest AS (
    SELECT series_id, fetch_id FROM usable
    QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT l.series_id, l."Date", l."Value", l.fetch_id, l.fetched_at
FROM last_in_response l JOIN latest USING (series_id, fetch_id)
