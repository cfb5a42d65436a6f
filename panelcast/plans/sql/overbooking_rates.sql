WITH days AS (
    SELECT *, 'all' AS "all", air_genre_name AS genre, visit_date::VARCHAR AS "date"
    FROM booking_reconciliation JOIN primary_stores USING (air_store_id)
)
SELECT dimension, group_name, count(*) AS store_days, count(*) FILTER (air_guests > visitors) AS air_over,
       count(*) FILTER (air_guests > visitors OR hpg_guests > visitors) AS larger_over,
       count(*) FILTER (overbooked) AS total_over, count(*) FILTER (net_guests > visitors) AS net_over,
       100 * nullif(total_over, 0) / store_days AS total_over_pct, avg(difference) AS mean_difference
FROM days UNPIVOT (group_name FOR dimension IN ("all", genre, city, "date"))
GROUP BY dimension, group_name
