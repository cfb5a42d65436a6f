WITH seen AS (
    SELECT 'report' AS feed, air_store_id, visit_date FROM air_visit_data
    UNION ALL SELECT feed, air_store_id, visit_date FROM all_bookings WHERE air_store_id IS NOT NULL
)
SELECT air_store_id,
       min(visit_date) FILTER (feed = 'report') AS first_report,
       max(visit_date) FILTER (feed = 'report') AS last_report,
       min(visit_date) FILTER (feed = 'air') AS first_air_booking,
       max(visit_date) FILTER (feed = 'air') AS last_air_booking,
       min(visit_date) FILTER (feed = 'hpg') AS first_hpg_booking,
       max(visit_date) FILTER (feed = 'hpg') AS last_hpg_booking,
       min(visit_date) AS first_seen
FROM seen GROUP BY ALL
