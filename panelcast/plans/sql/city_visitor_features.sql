WITH cities AS (
    SELECT city, visit_date, avg(if(open_usually = 0 AND visitors = 0, NULL, visitors)) AS v
    FROM visit_panel
    JOIN store_status_flags USING (air_store_id, visit_date)
    JOIN primary_stores USING (air_store_id)
    WHERE city IS NOT NULL GROUP BY ALL
)
SELECT city, visit_date, v AS visitors_nbrs, lag(v, 1) OVER days AS visitors_nbrs_lag_1,
       lag(v, 7) OVER days AS visitors_nbrs_lag_7, lag(v, 28) OVER days AS visitors_nbrs_lag_28,
       avg(v) OVER w7 AS visitors_nbrs_mean_7, median(v) OVER w7 AS visitors_nbrs_median_7,
       stddev_pop(v) OVER w7 AS visitors_nbrs_std_7,
       avg(v) OVER w14 AS visitors_nbrs_mean_14, median(v) OVER w14 AS visitors_nbrs_median_14,
       stddev_pop(v) OVER w14 AS visitors_nbrs_std_14,
       avg(v) OVER w28 AS visitors_nbrs_mean_28, median(v) OVER w28 AS visitors_nbrs_median_28,
       stddev_pop(v) OVER w28 AS visitors_nbrs_std_28,
       avg(v) OVER weekdays AS visitors_nbrs_dow_mean, median(v) OVER weekdays AS visitors_nbrs_dow_median,
       stddev_samp(v) OVER weekdays AS visitors_nbrs_dow_std
FROM cities
WINDOW
    days AS (PARTITION BY city ORDER BY visit_date),
    w7 AS (PARTITION BY city ORDER BY visit_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
    w14 AS (PARTITION BY city ORDER BY visit_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING),
    w28 AS (PARTITION BY city ORDER BY visit_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING),
    weekdays AS (PARTITION BY city, isodow(visit_date) ORDER BY visit_date
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
