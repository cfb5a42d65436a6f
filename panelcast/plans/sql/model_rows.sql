WITH days AS (
    SELECT * FROM visit_panel JOIN primary_stores USING (air_store_id)
    WHERE visit_date >= open_date + INTERVAL 1 MONTH
      AND visit_date IN (SELECT calendar_date FROM date_info)
)
SELECT *, if(dense_rank() OVER (ORDER BY visit_date DESC)
                 <= (SELECT ceil(count(DISTINCT visit_date) / 10) FROM days), 'holdout', 'train') AS split
FROM days
