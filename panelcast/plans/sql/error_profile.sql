WITH days AS (
    SELECT dimension, group_name, visit_date, mean_error AS e FROM daily_errors WHERE dimension <> 'all'
),
lagged AS (
    SELECT *, lag(e, k) OVER (PARTITION BY dimension, group_name, k ORDER BY visit_date) AS earlier
    FROM days, range(1, 15) lags(k)
),
correlations AS (
    SELECT dimension, group_name, k, round_even(nullif(corr(e, earlier), 'NaN'), 3) AS r FROM lagged GROUP BY ALL
),
repeats AS (SELECT dimension, group_name, list(r ORDER BY k) AS r FROM correlations GROUP BY ALL),
measures AS (
    SELECT dimension, group_name, round_even(avg(e), 3) AS mean_error, round_even(stddev_samp(e), 3) AS std_error,
           round_even(min(abs(e)), 3) AS min_abs_error, round_even(max(e), 3) AS max_pos_error,
           round_even(abs(min(e)), 3) AS max_neg_error
    FROM days GROUP BY ALL
)
SELECT m.*, r[1] AS acf_1, r[2] AS acf_2, r[3] AS acf_3, r[4] AS acf_4, r[5] AS acf_5, r[6] AS acf_6, r[7] AS acf_7,
       r[8] AS acf_8, r[9] AS acf_9, r[10] AS acf_10, r[11] AS acf_11, r[12] AS acf_12, r[13] AS acf_13,
       r[14] AS acf_14,
       mean_error / coalesce(nullif(max(abs(mean_error)) OVER peers, 0), 1) AS mean_error_scaled,
       std_error / coalesce(nullif(max(std_error) OVER peers, 0), 1) AS std_error_scaled,
       min_abs_error / coalesce(nullif(max(min_abs_error) OVER peers, 0), 1) AS min_abs_error_scaled,
       max_pos_error / coalesce(nullif(max(abs(max_pos_error)) OVER peers, 0), 1) AS max_pos_error_scaled,
       max_neg_error / coalesce(nullif(max(max_neg_error) OVER peers, 0), 1) AS max_neg_error_scaled
FROM measures m JOIN repeats USING (dimension, group_name)
WINDOW peers AS (PARTITION BY dimension)
