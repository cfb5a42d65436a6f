WITH masked AS (
    SELECT air_store_id, visit_date,
           if(visitors = 0 AND lead(open_usually) OVER (PARTITION BY air_store_id ORDER BY visit_date) = 0,
              NULL, visitors) AS v
    FROM visit_panel JOIN store_status_flags USING (air_store_id, visit_date)
)
SELECT air_store_id, visit_date,
       avg(v) OVER w7 AS visitors_mean_7, median(v) OVER w7 AS visitors_median_7,
       stddev_pop(v) OVER w7 AS visitors_std_7,
       max(v) OVER w7 AS visitors_max_7, min(v) OVER w7 AS visitors_min_7,
       avg(v) OVER w14 AS visitors_mean_14, median(v) OVER w14 AS visitors_median_14,
       stddev_pop(v) OVER w14 AS visitors_std_14,
       max(v) OVER w14 AS visitors_max_14, min(v) OVER w14 AS visitors_min_14,
       avg(v) OVER w28 AS visitors_mean_28, median(v) OVER w28 AS visitors_median_28,
       stddev_pop(v) OVER w28 AS visitors_std_28,
       max(v) OVER w28 AS visitors_max_28, min(v) OVER w28 AS visitors_min_28
FROM masked
WINDOW
    w7 AS (PARTITION BY air_store_id ORDER BY visit_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
    w14 AS (PARTITION BY air_store_id ORDER BY visit_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING),
    w28 AS (PARTITION BY air_store_id ORDER BY visit_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
