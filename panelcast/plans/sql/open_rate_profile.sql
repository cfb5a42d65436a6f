WITH days AS (
    SELECT air_store_id AS store, isodow(visit_date) AS weekday, holiday_flg, (visitors <> 0)::INT AS is_open
    FROM visit_panel JOIN date_info ON calendar_date = visit_date
)
SELECT coalesce(store, 'all') AS air_store_id,
       coalesce(avg(is_open) FILTER (weekday = 1), 0) AS open_mon,
       coalesce(avg(is_open) FILTER (weekday = 2), 0) AS open_tue,
       coalesce(avg(is_open) FILTER (weekday = 3), 0) AS open_wed,
       coalesce(avg(is_open) FILTER (weekday = 4), 0) AS open_thu,
       coalesce(avg(is_open) FILTER (weekday = 5), 0) AS open_fri,
       coalesce(avg(is_open) FILTER (weekday = 6), 0) AS open_sat,
       coalesce(avg(is_open) FILTER (weekday = 7), 0) AS open_sun,
       coalesce(avg(is_open) FILTER (holiday_flg = 1), 0) AS open_holiday,
       coalesce(avg(is_open) FILTER (holiday_flg <> 1), 0) AS open_non_holiday
FROM days GROUP BY ROLLUP (store)
