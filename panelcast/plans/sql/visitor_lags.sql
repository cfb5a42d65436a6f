SELECT p.air_store_id, p.visit_date, d.visitors AS visitors_lag_1, w.visitors AS visitors_lag_7,
       f.visitors AS visitors_lag_28, coalesce(m.visitors, f.visitors) AS visitors_last_month
FROM visit_panel p
LEFT JOIN visit_panel d ON d.air_store_id = p.air_store_id AND d.visit_date = p.visit_date - 1
LEFT JOIN visit_panel w ON w.air_store_id = p.air_store_id AND w.visit_date = p.visit_date - 7
LEFT JOIN visit_panel f ON f.air_store_id = p.air_store_id AND f.visit_date = p.visit_date - 28
LEFT JOIN visit_panel m ON m.air_store_id = p.air_store_id AND m.visit_date = p.visit_date - INTERVAL 1 MONTH
