WITH days AS (
    SELECT * FROM visit_panel JOIN booked_spans USING (air_store_id)
    WHERE visit_date BETWEEN '2016-07-26' AND '2016-10-26' AND visit_date BETWEEN first_booked AND last_booked
)
SELECT days_before, days_after, count(visitors) AS store_days,
       coalesce(sum(guests), 0)::BIGINT AS estimated_guests,
       nullif(corr(coalesce(guests, 0), visitors), 'NaN') AS correlation,
       round(correlation, 2) AS rounded_correlation
FROM (VALUES (1000, 0), (60, 0), (14, 14)) settings(days_before, days_after)
LEFT JOIN days ON true
LEFT JOIN outage_estimates USING (days_before, air_store_id, visit_date)
GROUP BY days_before, days_after
