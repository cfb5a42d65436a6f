WITH quartiles AS (
    SELECT dimension, group_name, count(*) AS day_count, quantile_cont(mean_error, 0.25) AS q1,
           quantile_cont(mean_error, 0.5) AS median, quantile_cont(mean_error, 0.75) AS q3
    FROM daily_errors WHERE dimension <> 'all' GROUP BY ALL
),
judged AS (
    SELECT *, mean_error BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM quartiles JOIN daily_errors USING (dimension, group_name)
)
SELECT dimension, group_name, day_count, q1, median, q3, least(min(mean_error) FILTER (inside), q1) AS whisker_low,
       greatest(max(mean_error) FILTER (inside), q3) AS whisker_high, count(*) FILTER (NOT inside) AS outlier_count
FROM judged GROUP BY dimension, group_name, day_count, q1, median, q3
