SELECT dimension, group_name, count(*) AS row_count,
       sqrt(avg((ln(1 + greatest(predicted, 0)) - ln(1 + actual)) ^ 2)) AS rmsle,
       avg(abs(error)) AS mae, avg(error ^ 2) AS mse, 1 - mse / nullif(var_pop(actual), 0) AS r2
FROM grouped_residuals GROUP BY dimension, group_name
