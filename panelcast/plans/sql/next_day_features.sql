WITH today AS (SELECT * FROM future_days QUALIFY visit_date = min(visit_date) OVER ()),
slice AS (
    SELECT air_store_id, visit_date, city, visitors::DOUBLE AS visitors
    FROM visit_panel JOIN primary_stores USING (air_store_id)
    WHERE visit_date >= (SELECT min(visit_date) FROM today) - INTERVAL 1 MONTH
    UNION ALL SELECT air_store_id, visit_date, city, NULL FROM today
),
flagged AS (
    SELECT *, (SELECT min(visit_date) FROM today) - visit_date AS age,
           if(count(*) OVER weeks = 4, (median(visitors) OVER weeks > 0.5)::INT, NULL) AS is_open
    FROM slice
    WINDOW weeks AS (PARTITION BY air_store_id, isodow(visit_date) ORDER BY visit_date
                     ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
),
masked AS (
    SELECT d.*, if(d.visitors = 0 AND n.is_open = 0, NULL, d.visitors) AS v
    FROM flagged d LEFT JOIN flagged n ON n.air_store_id = d.air_store_id AND n.age = d.age - 1
),
city_days AS (
    SELECT city, age, avg(if(is_open = 0 AND visitors = 0, NULL, visitors)) AS v FROM flagged GROUP BY ALL
),
cities AS (
    SELECT city, max(v) FILTER (age = 1) AS visitors_nbrs_lag_1, max(v) FILTER (age = 7) AS visitors_nbrs_lag_7,
           max(v) FILTER (age = 28) AS visitors_nbrs_lag_28,
           avg(v) FILTER (age <= 7) AS visitors_nbrs_mean_7,
           median(v) FILTER (age <= 7) AS visitors_nbrs_median_7,
           stddev_pop(v) FILTER (age <= 7) AS visitors_nbrs_std_7,
           avg(v) FILTER (age <= 14) AS visitors_nbrs_mean_14,
           median(v) FILTER (age <= 14) AS visitors_nbrs_median_14,
           stddev_pop(v) FILTER (age <= 14) AS visitors_nbrs_std_14,
           avg(v) FILTER (age <= 28) AS visitors_nbrs_mean_28,
           median(v) FILTER (age <= 28) AS visitors_nbrs_median_28,
           stddev_pop(v) FILTER (age <= 28) AS visitors_nbrs_std_28
    FROM city_days GROUP BY city
),
stores AS (
    SELECT air_store_id, max(is_open) FILTER (age = 0) AS open_usually,
           avg(v) FILTER (age <= 7) AS visitors_mean_7, median(v) FILTER (age <= 7) AS visitors_median_7,
           stddev_pop(v) FILTER (age <= 7) AS visitors_std_7,
           max(v) FILTER (age <= 7) AS visitors_max_7, min(v) FILTER (age <= 7) AS visitors_min_7,
           avg(v) FILTER (age <= 14) AS visitors_mean_14, median(v) FILTER (age <= 14) AS visitors_median_14,
           stddev_pop(v) FILTER (age <= 14) AS visitors_std_14,
           max(v) FILTER (age <= 14) AS visitors_max_14, min(v) FILTER (age <= 14) AS visitors_min_14,
           avg(v) FILTER (age <= 28) AS visitors_mean_28, median(v) FILTER (age <= 28) AS visitors_median_28,
           stddev_pop(v) FILTER (age <= 28) AS visitors_std_28,
           max(v) FILTER (age <= 28) AS visitors_max_28, min(v) FILTER (age <= 28) AS visitors_min_28,
           max(visitors) FILTER (age = 1) AS visitors_lag_1, max(visitors) FILTER (age = 7) AS visitors_lag_7,
           max(visitors) FILTER (age = 28) AS visitors_lag_28,
           max(visitors) FILTER (visit_date = visit_date + age::INT - INTERVAL 1 MONTH) AS visitors_last_month,
           avg(visitors) FILTER (age % 7 = 0) AS visitors_dow_mean,
           median(visitors) FILTER (age % 7 = 0) AS visitors_dow_median,
           stddev_samp(visitors) FILTER (age % 7 = 0) AS visitors_dow_std,
           visitors_dow_mean AS visitors_dow_mean_4, visitors_dow_median AS visitors_dow_median_4,
           visitors_dow_std AS visitors_dow_std_4
    FROM masked GROUP BY air_store_id
)
SELECT air_store_id, visit_date,
       s.* EXCLUDE (air_store_id) REPLACE (
           coalesce(s.visitors_lag_28, visitors_nbrs_lag_28) AS visitors_lag_28,
           coalesce(s.visitors_last_month, s.visitors_lag_28, visitors_nbrs_lag_28) AS visitors_last_month),
       c.* EXCLUDE (city)
FROM today JOIN stores s USING (air_store_id) LEFT JOIN cities c USING (city)
