SELECT source, dimension, group_name, count(size) AS value_count, coalesce(sum(size), 0)::BIGINT AS guests,
       avg(size) AS mean_guests
FROM (SELECT source, guests AS size, visit_date::VARCHAR AS "date", store_id AS store FROM feed_activity)
     UNPIVOT (group_name FOR dimension IN ("date", store))
GROUP BY ALL
