WITH stores AS (
    SELECT air_genre_name AS genre, city, air_store_id IN (
               SELECT air_store_id FROM store_id_relation JOIN hpg_store_info USING (hpg_store_id)) AS paired
    FROM primary_stores
)
SELECT dimension, group_name, count(*) AS store_count, count(*) FILTER (paired) AS paired_count,
       100 * nullif(paired_count, 0) / store_count AS paired_pct
FROM stores UNPIVOT (group_name FOR dimension IN (genre, city))
GROUP BY dimension, group_name
