SELECT period, coalesce(sum(r.visitors), 0)::BIGINT AS visitors,
       coalesce(sum(r.total_guests), 0)::BIGINT AS total_guests, avg(r.visitors) AS mean_visitors,
       count(DISTINCT air_store_id) FILTER (bookable) AS bookable_stores,
       bookable_stores - count(DISTINCT air_store_id) FILTER (bookable AND r.total_guests > 0)
           AS never_booked_stores
FROM (VALUES ('june', DATE '2016-06-01', DATE '2016-06-30'), ('july', DATE '2016-07-01', DATE '2016-07-25'))
     periods(period, first_date, last_date)
LEFT JOIN booking_reconciliation r ON visit_date BETWEEN first_date AND last_date
GROUP BY period
