WITH secondary AS (
    SELECT air_store_id, visit_date, sum(size)::BIGINT AS booked, sum(size) FILTER (repeated)::BIGINT AS copied
    FROM linked_bookings WHERE feed = 'hpg' GROUP BY ALL
)
SELECT air_store_id, visit_date, visitors, coalesce(guests, 0) AS air_guests, coalesce(booked, 0) AS hpg_guests,
       air_guests + hpg_guests AS total_guests, total_guests - visitors AS difference,
       difference > 0 AS overbooked, coalesce(copied, 0) AS duplicate_guests,
       total_guests - duplicate_guests AS net_guests,
       coalesce(visit_date BETWEEN first_booked AND last_booked, false) AS bookable,
       hpg_store_id IS NOT NULL AS linked
FROM visit_panel
SEMI JOIN air_store_info USING (air_store_id)
LEFT JOIN booking_outage_repair USING (air_store_id, visit_date)
LEFT JOIN secondary USING (air_store_id, visit_date)
LEFT JOIN booked_spans USING (air_store_id)
LEFT JOIN store_id_relation USING (air_store_id)
