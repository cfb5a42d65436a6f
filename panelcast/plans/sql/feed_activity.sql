SELECT DISTINCT 'air_visit_data' AS source, air_store_id AS store_id, visit_date, visitors AS guests
FROM air_visit_data
UNION ALL
SELECT feed || '_reserve', store_id, visit_date, reserve_visitors FROM all_bookings
