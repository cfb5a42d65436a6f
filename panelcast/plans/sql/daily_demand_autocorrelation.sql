WITH days AS (
    SELECT visit_date, avg(visitors) - avg(avg(visitors)) OVER () AS d FROM visit_panel GROUP BY visit_date
),
wanted AS (SELECT days.*, k::INT AS lag_days FROM days, range(1, 29) lags(k))
SELECT lag_days, count(*) AS day_count, coalesce(sum(a.d * b.d), 0) / nullif(sum(a.d ^ 2), 0) AS acf
FROM wanted a LEFT JOIN days b ON b.visit_date = a.visit_date - lag_days
GROUP BY ALL
