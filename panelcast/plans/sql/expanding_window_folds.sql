WITH days AS (
    SELECT visit_date, count(*) AS n, row_number() OVER (ORDER BY visit_date DESC) AS back
    FROM model_rows WHERE split = 'train' GROUP BY visit_date
),
roles AS (
    SELECT *, back > (4 - i) * t AND back <= (5 - i) * t AS tested, back - (5 - i) * t BETWEEN 1 AND reach AS trained
    FROM days, range(5) folds(i),
         (VALUES ('ridge', 1, 90), ('boosted', 1, 1000000), ('backtest', 7, 1000000)) schemes(scheme, t, reach)
)
SELECT scheme, i::INT AS fold,
       min(visit_date) FILTER (trained) AS train_start, max(visit_date) FILTER (trained) AS train_end,
       min(visit_date) FILTER (tested) AS test_start, max(visit_date) FILTER (tested) AS test_end,
       sum(n) FILTER (trained)::BIGINT AS train_rows, sum(n) FILTER (tested)::BIGINT AS test_rows
FROM roles GROUP BY ALL
