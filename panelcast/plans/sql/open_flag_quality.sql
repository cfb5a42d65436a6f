WITH days AS (
    SELECT open_usually, open_usually_static, visitors AS y, visitors_dow_mean AS z
    FROM visit_panel
    JOIN store_status_flags USING (air_store_id, visit_date)
    JOIN weekday_visitor_stats USING (air_store_id, visit_date)
),
figures AS (
    SELECT flag, count(*) AS store_days, nullif(corr(x, y), 'NaN') AS correlation,
           avg(y) FILTER (x = 0) AS mean_closed, avg(y) FILTER (x = 1) AS mean_open,
           corr(x, y) FILTER (z IS NOT NULL) AS xy, corr(x, z) AS xz, corr(y, z) AS yz
    FROM days UNPIVOT (x FOR flag IN (open_usually, open_usually_static)) GROUP BY flag
)
SELECT * EXCLUDE (xy, xz, yz), nullif((xy - xz * yz) / sqrt((1 - xz ^ 2) * (1 - yz ^ 2)), 'NaN') AS partial_correlation
FROM figures
