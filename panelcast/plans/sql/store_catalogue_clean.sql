WITH secondary AS (
    SELECT hpg_store_id AS store_id, hpg_genre_name AS genre, latitude, longitude,
           array_to_string(string_split(hpg_area_name, ' ')[1:2], ' ') AS city_region,
           nullif(coalesce(new_name, string_split(hpg_area_name, ' ')[1]), 'None') AS city
    FROM hpg_store_info
    LEFT JOIN name_merges ON name_kind = 'city' AND old_name = string_split(hpg_area_name, ' ')[1]
),
located AS (SELECT * FROM secondary WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
donors AS (
    SELECT a.store_id, b.store_id AS filled_from, b.city
    FROM located a, located b
    WHERE a.city IS NULL AND b.city IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY a.store_id ORDER BY
        sin(radians(b.latitude - a.latitude) / 2) ^ 2 + cos(radians(a.latitude)) * cos(radians(b.latitude))
            * sin(radians(b.longitude - a.longitude) / 2) ^ 2, b.store_id) = 1
)
SELECT 'hpg' AS feed, store_id, genre, city_region, coalesce(s.city, d.city) AS city, filled_from
FROM secondary s LEFT JOIN donors d USING (store_id)
UNION ALL
SELECT 'air', air_store_id, p.air_genre_name, array_to_string(string_split(air_area_name, ' ')[1:2], ' '),
       city, NULL
FROM primary_stores p JOIN air_store_info USING (air_store_id)
