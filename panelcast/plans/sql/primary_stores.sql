SELECT air_store_id, coalesce(new_name, air_genre_name) AS air_genre_name,
       string_split(air_area_name, ' ')[1] AS city
FROM air_store_info LEFT JOIN name_merges ON name_kind = 'genre' AND old_name = air_genre_name
