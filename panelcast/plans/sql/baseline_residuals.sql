WITH train AS (
    SELECT *, isodow(visit_date) AS weekday
    FROM model_rows JOIN weekday_visitor_stats USING (air_store_id, visit_date) WHERE split = 'train'
),
own AS (SELECT air_store_id, weekday, arg_max(visitors_dow_mean, visit_date) AS level FROM train GROUP BY ALL),
pooled AS (SELECT weekday, avg(visitors_dow_mean) AS average FROM train GROUP BY ALL)
SELECT air_store_id, visit_date, city, air_genre_name AS genre, visitors AS actual,
       coalesce(level, average, 0) AS predicted, actual - predicted AS error
FROM (SELECT *, isodow(visit_date) AS weekday FROM model_rows WHERE split = 'holdout')
LEFT JOIN own USING (air_store_id, weekday)
LEFT JOIN pooled USING (weekday)
