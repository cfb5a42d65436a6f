SELECT air_store_id, visit_date, visitors, sum(size)::BIGINT AS booked_guests, booked_guests - visitors AS excess
FROM (SELECT DISTINCT * FROM air_visit_data) JOIN all_bookings USING (air_store_id, visit_date)
GROUP BY air_store_id, visit_date, visitors HAVING booked_guests > visitors
