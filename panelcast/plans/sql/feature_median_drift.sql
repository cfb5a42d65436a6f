SELECT feature, median(value) FILTER (split = 'train') AS median_train,
       median(value) FILTER (split = 'holdout') AS median_holdout, median_holdout - median_train AS difference
FROM feature_values JOIN model_rows USING (air_store_id, visit_date)
WHERE feature <> 'visitors' GROUP BY feature
