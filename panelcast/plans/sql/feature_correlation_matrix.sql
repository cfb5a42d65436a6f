SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.value + b.value) AS row_count,
       nullif(corr(a.value, b.value), 'NaN') AS correlation, coalesce(abs(correlation) > 0.8, false) AS strong
FROM feature_values a JOIN feature_values b USING (air_store_id, visit_date)
WHERE a.feature < b.feature
GROUP BY a.feature, b.feature
