SELECT DISTINCT air_store_id, visit_datetime, reserve_datetime, reserve_visitors, store_id AS hpg_store_id
FROM linked_bookings WHERE repeated
