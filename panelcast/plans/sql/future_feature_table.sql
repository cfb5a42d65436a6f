WITH spans AS (
    SELECT air_store_id, min(visit_date) AS first_booked, max(visit_date) AS last_booked
    FROM store_lead_totals GROUP BY ALL
),
latest AS (SELECT kind, category, arg_max_null(value, visit_date) AS value FROM category_values GROUP BY ALL),
weekdays AS (
    SELECT air_store_id, (isodow(visit_date) - 1)::INT AS day_of_week, COLUMNS('_dow_(mean|median|std)$')
    FROM weekday_visitor_stats
    JOIN primary_stores USING (air_store_id)
    LEFT JOIN city_visitor_features USING (city, visit_date)
    QUALIFY visit_date = max(visit_date) OVER (PARTITION BY air_store_id, isodow(visit_date))
)
SELECT air_store_id, visit_date, air_genre_name, city,
       coalesce(open_date >= visit_date - INTERVAL 6 MONTH, false)::INT AS opened_recently,
       day_of_week, holiday_flg, days_from_holiday, holiday_to_workday_flg, golden_week_flg, week_after_gw_flg,
       coalesce(c.value, (SELECT arg_max_null(g, visit_date) FROM category_values)) AS air_city_te,
       coalesce(k.value, (SELECT arg_max_null(g, visit_date) FROM category_values)) AS air_genre_te,
       (visit_date BETWEEN '2016-07-26' AND '2016-10-26' OR first_booked IS NULL
           OR visit_date NOT BETWEEN first_booked AND last_booked)::INT AS reservation_impossibility_flag,
       coalesce(curve[1], 0) AS total_reservations, coalesce(total_mean, 0) AS total_reservations_nbrs,
       w.* EXCLUDE (air_store_id, day_of_week)
FROM future_days
JOIN calendar_features ON calendar_date = visit_date
LEFT JOIN (SELECT DISTINCT air_store_id, open_date FROM visit_panel) USING (air_store_id)
LEFT JOIN spans USING (air_store_id)
LEFT JOIN store_lead_totals USING (air_store_id, visit_date)
LEFT JOIN (SELECT * FROM city_booking_curves WHERE lead_days = 1) USING (city, visit_date)
LEFT JOIN weekdays w USING (air_store_id, day_of_week)
LEFT JOIN latest c ON c.kind = 'city' AND c.category = city
LEFT JOIN latest k ON k.kind = 'air_genre_name' AND k.category = air_genre_name
