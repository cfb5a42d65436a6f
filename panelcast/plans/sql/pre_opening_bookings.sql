WITH days AS (
    SELECT air_store_id, first_seen, first_report,
           unnest(generate_series(first_seen, (SELECT max(visit_date) FROM air_visit_data), INTERVAL 1 DAY))::DATE AS visit_date
    FROM store_lifespan
),
booked AS (SELECT air_store_id, visit_date, sum(guests) AS guests FROM daily_bookings GROUP BY ALL),
marked AS (
    SELECT *, coalesce(visit_date < first_report, true) AS added FROM days LEFT JOIN booked USING (air_store_id, visit_date)
)
SELECT air_store_id, first_seen, first_report, count(*) AS panel_days, count(*) FILTER (added) AS added_days,
       count(*) FILTER (added AND guests > 0) AS booked_days,
       coalesce(sum(guests) FILTER (added), 0)::BIGINT AS booked_guests
FROM marked GROUP BY ALL
