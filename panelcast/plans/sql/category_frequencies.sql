WITH sizes AS (
    SELECT feed, dimension, group_name, count(*) AS store_count
    FROM store_catalogue_clean UNPIVOT (group_name FOR dimension IN (city, city_region, genre))
    GROUP BY ALL
)
SELECT feed, dimension, direction,
       row_number() OVER (ranking ORDER BY sign * store_count, group_name)::INT AS place,
       group_name, store_count, count(*) FILTER (store_count <= 5) OVER ranking AS rare_values
FROM sizes, (VALUES ('most', -1), ('least', 1)) directions(direction, sign)
WINDOW ranking AS (PARTITION BY feed, dimension, direction)
QUALIFY place <= 10
