WITH chosen AS (
    SELECT air_store_id, visit_date, f.visitors, split,
           days_from_holiday, holiday_to_workday_flg, golden_week_flg, week_after_gw_flg, open_usually,
           air_city_te, air_genre_te, reservation_impossibility_flag, total_reservations, total_reservations_nbrs,
           visitors_max_7, visitors_min_7, visitors_mean_14, visitors_median_28, visitors_std_28,
           visitors_nbrs_median_14, visitors_nbrs_std_28, visitors_lag_1, visitors_lag_7, visitors_lag_28,
           visitors_nbrs_lag_1, visitors_nbrs_lag_7, visitors_nbrs_lag_28, visitors_last_month,
           visitors_dow_median, visitors_dow_std, visitors_dow_mean_4, visitors_dow_median_4, visitors_dow_std_4
    FROM feature_table_build f JOIN model_rows USING (air_store_id, visit_date)
)
SELECT air_store_id, visit_date, visitors, split,
       coalesce(COLUMNS(* EXCLUDE (air_store_id, visit_date, visitors, split))::DOUBLE, 0)
FROM chosen
