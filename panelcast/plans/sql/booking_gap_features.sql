WITH stores AS (
    SELECT air_store_id, visit_date, city, open_usually, total_reservations_nbrs,
           lag(total_reservations - visitors) OVER days AS gap, lead(open_usually) OVER days AS open_tomorrow
    FROM visit_panel
    JOIN store_status_flags USING (air_store_id, visit_date)
    JOIN store_booking_features USING (air_store_id, visit_date)
    LEFT JOIN primary_stores USING (air_store_id)
    WINDOW days AS (PARTITION BY air_store_id ORDER BY visit_date)
),
seen_by_stores AS (
    SELECT city, visit_date, open_usually,
           lag(total_reservations_nbrs - visitors_nbrs) OVER (PARTITION BY air_store_id ORDER BY visit_date) AS x
    FROM stores JOIN city_visitor_features USING (city, visit_date)
),
city_gaps AS (
    SELECT city, visit_date, max(if(open_usually = 0 AND x = 0, NULL, x)) AS v FROM seen_by_stores GROUP BY ALL
),
cities AS (
    SELECT city, visit_date, v AS nbr_res_visitors_diff,
           avg(v) OVER (days ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS nbr_res_visitors_diff_mean_7,
           avg(v) OVER (days ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS nbr_res_visitors_diff_mean_14,
           avg(v) OVER (days ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS nbr_res_visitors_diff_mean_28
    FROM city_gaps WINDOW days AS (PARTITION BY city ORDER BY visit_date)
),
masked AS (SELECT *, if(gap = 0 AND open_tomorrow = 0, NULL, gap) AS v FROM stores)
SELECT air_store_id, visit_date, gap AS res_visitors_diff,
       avg(v) OVER (days ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS res_visitors_diff_mean_7,
       avg(v) OVER (days ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS res_visitors_diff_mean_14,
       avg(v) OVER (days ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS res_visitors_diff_mean_28,
       COLUMNS('^nbr_')
FROM masked LEFT JOIN cities USING (city, visit_date)
WINDOW days AS (PARTITION BY air_store_id ORDER BY visit_date)
