SELECT feed, store_id, air_store_id, visit_date, sum(size)::BIGINT AS guests,
       visit_date BETWEEN '2016-07-26' AND '2016-10-26' AS in_outage
FROM all_bookings GROUP BY ALL
