WITH days AS (
    SELECT visit_date, (isodow(visit_date) - 1)::INT AS day_of_week, holiday_flg, 100 * avg(overbooked::INT) AS rate
    FROM booking_reconciliation JOIN date_info ON calendar_date = visit_date
    GROUP BY visit_date, holiday_flg HAVING rate > 0
)
SELECT dimension, group_value, count(*) AS day_count, median(rate) AS median_pct
FROM days UNPIVOT (group_value FOR dimension IN (day_of_week, holiday_flg)) GROUP BY ALL
