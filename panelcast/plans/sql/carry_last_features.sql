WITH latest AS (
    SELECT air_store_id, isodow(visit_date) AS weekday, arg_max(open_usually, visit_date) AS open_usually,
           arg_max(visitors_mean_7, visit_date) AS visitors_mean_7,
           arg_max(visitors_std_7, visit_date) AS visitors_std_7,
           arg_max(visitors_lag_28, visit_date) AS visitors_lag_28
    FROM store_status_flags
    JOIN rolling_visitor_stats USING (air_store_id, visit_date)
    JOIN visitor_lags USING (air_store_id, visit_date)
    GROUP BY ALL
)
SELECT r.air_store_id, visit_date, open_usually, visitors_mean_7, visitors_std_7, visitors_lag_28
FROM requested_days r LEFT JOIN latest l ON l.air_store_id = r.air_store_id AND weekday = isodow(visit_date)
