SELECT feed, store_id,
       if(visit_datetime >= (SELECT min(visit_date) FROM requested_days), 'target', 'occurred') AS side,
       air_store_id, count(*) AS bookings, sum(size)::BIGINT AS guests,
       min(visit_date) AS first_date, max(visit_date) AS last_date
FROM all_bookings GROUP BY 1, 2, 3, 4
