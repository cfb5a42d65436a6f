WITH periods AS (
    SELECT if(festive, 'festival', 'not_festival') AS period, * FROM trading_days
    UNION ALL SELECT 'week_before', * FROM trading_days
              WHERE (SELECT min(visit_date) FROM trading_days WHERE festive) - visit_date BETWEEN 1 AND 7
    UNION ALL SELECT 'week_after', * FROM trading_days
              WHERE visit_date - (SELECT max(visit_date) FROM trading_days WHERE festive) BETWEEN 1 AND 7
)
SELECT period, dimension, group_name, count(*) AS store_days, avg(visitors) AS mean_visitors
FROM periods UNPIVOT (group_name FOR dimension IN (genre, day_of_week)) GROUP BY ALL
