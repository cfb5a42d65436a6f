WITH days AS (
    SELECT air_store_id, visit_date, visitors - avg(visitors) OVER (PARTITION BY air_store_id) AS d FROM visit_panel
),
wanted AS (SELECT days.*, k::INT AS lag_days FROM days, range(1, 8) lags(k))
SELECT a.air_store_id, lag_days, count(*) AS day_count, coalesce(sum(a.d * b.d), 0) / nullif(sum(a.d ^ 2), 0) AS acf
FROM wanted a LEFT JOIN days b ON b.air_store_id = a.air_store_id AND b.visit_date = a.visit_date - lag_days
GROUP BY ALL
