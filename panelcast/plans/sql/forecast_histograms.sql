WITH observed AS (
    SELECT * FROM (SELECT actual::DOUBLE AS actual, predicted, error FROM baseline_residuals)
    UNPIVOT (value FOR series IN (actual, predicted, error))
),
ranges AS (
    SELECT series, if(series = 'error', 29, 19) AS n,
           min(quantile_cont(value, 0.01)) OVER (PARTITION BY series = 'error') AS low,
           max(quantile_cont(value, 0.99)) OVER (PARTITION BY series = 'error') AS high
    FROM observed GROUP BY series
),
bins AS (
    SELECT series, i::INT AS bin, low + (high - low) * i / n AS lower_edge,
           low + (high - low) * (i + 1) / n AS upper_edge, i = n - 1 AS is_last
    FROM ranges JOIN range(29) numbers(i) ON i < n WHERE high > low
)
SELECT series, bin, lower_edge, upper_edge,
       count(*) FILTER (value >= lower_edge - 1e-9 AND value < upper_edge + if(is_last, 1e-9, -1e-9)) AS row_count
FROM bins JOIN observed USING (series) GROUP BY series, bin, lower_edge, upper_edge
