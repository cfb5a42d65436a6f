WITH scores AS (
    SELECT feature, var_samp(value) AS variance, quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr,
           nullif(corr(value, visitors), 'NaN') AS target_correlation
    FROM feature_values JOIN visit_panel USING (air_store_id, visit_date)
    WHERE feature <> 'visitors' GROUP BY feature
)
SELECT feature, variance / if(iqr = 0, 1, iqr) ^ 2 AS scaled_variance,
       coalesce(scaled_variance < 0.01, false) AS low_variance, target_correlation,
       coalesce(target_correlation < 0.2, true) AS weak,
       row_number() OVER (ORDER BY abs(target_correlation) DESC NULLS LAST, feature)::INT AS place
FROM scores
