SELECT air_store_id, visit_date,
       avg(visitors) OVER earlier AS visitors_dow_mean, median(visitors) OVER earlier AS visitors_dow_median,
       stddev_samp(visitors) OVER earlier AS visitors_dow_std,
       avg(visitors) OVER recent AS visitors_dow_mean_4, median(visitors) OVER recent AS visitors_dow_median_4,
       stddev_samp(visitors) OVER recent AS visitors_dow_std_4
FROM visit_panel
WINDOW earlier AS (PARTITION BY air_store_id, isodow(visit_date) ORDER BY visit_date
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       recent AS (PARTITION BY air_store_id, isodow(visit_date) ORDER BY visit_date
                  ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
