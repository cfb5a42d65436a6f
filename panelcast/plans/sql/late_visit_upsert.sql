WITH winners AS (
    SELECT store_id AS air_store_id, visit_date, guests, line_id
    FROM feed_lines_ingest JOIN feed_lines USING (line_id, feed)
    WHERE feed = 'air_visit_data' AND status = 'ok' AND guests IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY store_id, visit_date ORDER BY received_at DESC, line_id DESC) = 1
),
original AS (SELECT DISTINCT *, true AS was_stored FROM air_visit_data)
SELECT air_store_id, visit_date, coalesce(guests, o.visitors) AS visitors, line_id,
       CASE WHEN was_stored IS NULL THEN 'inserted'
            WHEN guests IS NOT NULL AND guests IS DISTINCT FROM o.visitors THEN 'updated'
            ELSE 'unchanged' END AS change
FROM original o FULL JOIN winners USING (air_store_id, visit_date)
