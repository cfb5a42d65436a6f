SELECT air_store_id, p.visit_date, city, air_genre_name, c.value AS air_city_te, k.value AS air_genre_te
FROM visit_panel p
JOIN primary_stores USING (air_store_id)
ASOF LEFT JOIN (SELECT * FROM category_values WHERE kind = 'city') c
    ON c.category = city AND c.visit_date <= p.visit_date
ASOF LEFT JOIN (SELECT * FROM category_values WHERE kind = 'air_genre_name') k
    ON k.category = air_genre_name AND k.visit_date <= p.visit_date
