SELECT feed, store_id, visit_date, count(*) AS bookings, sum(size)::BIGINT AS guests,
       sum(if(reserve_datetime::DATE < visit_date, size, 0))::BIGINT AS advance_guests,
       max(reserve_datetime) AS last_booked_at
FROM all_bookings GROUP BY ALL
