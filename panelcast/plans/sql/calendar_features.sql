WITH flagged AS (
    SELECT calendar_date, holiday_flg, year(calendar_date) IN (2016, 2017)
               AND strftime(calendar_date, '%m-%d') BETWEEN '04-29' AND '05-05' AS festive
    FROM date_info
)
SELECT calendar_date, year(calendar_date)::INT AS year, month(calendar_date)::INT AS month,
       day(calendar_date)::INT AS day, week(calendar_date)::INT AS week,
       strftime(calendar_date, '%a') AS day_str, strftime(calendar_date, '%Y_%-m') AS year_month,
       (isodow(calendar_date) - 1)::INT AS day_of_week, holiday_flg,
       (SELECT (d.calendar_date - h.calendar_date)::INT AS gap FROM flagged h WHERE h.holiday_flg = 1
        ORDER BY abs(gap), gap DESC LIMIT 1) AS days_from_holiday,
       (holiday_flg = 1 AND lead(holiday_flg, 1, 1) OVER (ORDER BY calendar_date) <> 1)::INT
           AS holiday_to_workday_flg,
       festive::INT AS golden_week_flg,
       coalesce(calendar_date - (SELECT max(f.calendar_date) FROM flagged f
                                 WHERE f.festive AND year(f.calendar_date) = year(d.calendar_date))
                BETWEEN 1 AND 7, false)::INT AS week_after_gw_flg
FROM flagged d
