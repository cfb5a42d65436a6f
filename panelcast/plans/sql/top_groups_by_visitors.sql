WITH reports AS (
    SELECT city, air_genre_name AS genre, visitors
    FROM (SELECT DISTINCT * FROM air_visit_data) JOIN primary_stores USING (air_store_id)
    WHERE visitors IS NOT NULL
),
means AS (
    SELECT dimension, group_name, count(*) AS store_days, avg(visitors) AS mean_visitors
    FROM reports UNPIVOT (group_name FOR dimension IN (city, genre)) GROUP BY ALL
)
SELECT dimension, direction,
       row_number() OVER (PARTITION BY dimension, direction ORDER BY sign * mean_visitors, group_name)::INT AS place,
       group_name, store_days, mean_visitors
FROM means, (VALUES ('highest', -1), ('lowest', 1)) directions(direction, sign)
QUALIFY place <= 10
