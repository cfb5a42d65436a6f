WITH grid AS (
    SELECT air_store_id, unnest(generate_series(
               first_primary, (SELECT max(visit_datetime)::DATE FROM air_reserve), INTERVAL 1 DAY))::DATE
               AS visit_date
    FROM booked_spans WHERE first_primary IS NOT NULL
)
SELECT air_store_id, visit_date, coalesce(b.guests, 0) AS guests, if(b.guests IS NULL, 'filled', 'feed') AS source
FROM grid LEFT JOIN (SELECT * FROM daily_bookings WHERE feed = 'air') b USING (air_store_id, visit_date)
WHERE visit_date NOT BETWEEN '2016-07-26' AND '2016-10-26'
UNION ALL
SELECT air_store_id, visit_date, guests, source FROM outage_estimates WHERE days_before = 60
