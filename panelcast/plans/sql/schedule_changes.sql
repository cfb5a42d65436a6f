WITH levels AS (
    SELECT air_store_id, visit_date, median(visitors) OVER weeks AS level
    FROM visit_panel
    WINDOW weeks AS (PARTITION BY air_store_id, isodow(visit_date) ORDER BY visit_date ROWS 3 PRECEDING)
    QUALIFY count(*) OVER weeks = 4
)
SELECT a.air_store_id, a.visit_date, (isodow(a.visit_date) - 1)::INT AS day_of_week,
       if(b.level = 0, 'closed_to_open', 'open_to_closed') AS change,
       b.level AS median_before, a.level AS median_after
FROM levels a JOIN levels b ON b.air_store_id = a.air_store_id AND b.visit_date = a.visit_date - 7
WHERE (a.level = 0) <> (b.level = 0)
