SELECT dimension, group_name, visit_date, count(*) AS store_count, avg(actual) AS actual_mean,
       avg(predicted) AS predicted_mean, avg(error) AS mean_error
FROM grouped_residuals GROUP BY ALL
