SELECT air_store_id, (isodow(visit_date) - 1)::INT AS day_of_week, count(*) AS day_count,
       avg(visitors) AS mean_visitors, stddev_samp(visitors) AS std_visitors, max(visit_date) AS latest_date,
       list_median(list(visitors ORDER BY visit_date DESC)[1:4]) AS recent_median
FROM (SELECT DISTINCT * FROM air_visit_data) WHERE visitors IS NOT NULL GROUP BY ALL
