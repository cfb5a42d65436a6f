SELECT air_store_id, visit_date, visitors, m.air_genre_name, m.city, day_of_week, opened_recently, open_usually,
       holiday_flg, days_from_holiday, holiday_to_workday_flg, golden_week_flg, week_after_gw_flg,
       air_city_te, air_genre_te, reservation_impossibility_flag, total_reservations, total_reservations_nbrs,
       r.* EXCLUDE (air_store_id, visit_date), l.* EXCLUDE (air_store_id, visit_date),
       w.* EXCLUDE (air_store_id, visit_date), c.* EXCLUDE (city, visit_date),
       g.* EXCLUDE (air_store_id, visit_date)
FROM model_rows m
LEFT JOIN city_visitor_features c USING (city, visit_date)
JOIN store_status_flags USING (air_store_id, visit_date)
JOIN target_encoding USING (air_store_id, visit_date)
JOIN store_booking_features USING (air_store_id, visit_date)
JOIN rolling_visitor_stats r USING (air_store_id, visit_date)
JOIN visitor_lags l USING (air_store_id, visit_date)
JOIN weekday_visitor_stats w USING (air_store_id, visit_date)
JOIN booking_gap_features g USING (air_store_id, visit_date)
JOIN calendar_features ON calendar_date = visit_date
