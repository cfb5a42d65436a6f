SELECT visit_date, visitors, air_genre_name AS genre, (isodow(visit_date) - 1)::VARCHAR AS day_of_week,
       year(visit_date) IN (2016, 2017) AND strftime(visit_date, '%m-%d') BETWEEN '04-29' AND '05-05' AS festive
FROM visit_panel
JOIN store_status_flags USING (air_store_id, visit_date)
JOIN primary_stores USING (air_store_id)
WHERE closed = 0
