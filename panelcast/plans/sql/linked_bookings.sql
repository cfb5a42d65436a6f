SELECT *, feed = 'hpg' AND EXISTS (
    SELECT 1 FROM air_reserve a
    WHERE a.air_store_id = b.air_store_id AND a.visit_datetime = b.visit_datetime
      AND a.reserve_datetime = b.reserve_datetime AND a.reserve_visitors = b.reserve_visitors
) AS repeated
FROM all_bookings b
WHERE air_store_id IS NOT NULL
