SELECT air_store_id, min(visit_date) AS first_booked, max(visit_date) AS last_booked,
       min(visit_date) FILTER (feed = 'air') AS first_primary
FROM all_bookings WHERE air_store_id IS NOT NULL GROUP BY ALL
