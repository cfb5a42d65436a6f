WITH stored AS (
    SELECT 'visits' AS table_name, air_store_id AS store_id, visit_date, visitors AS size FROM visit_panel
    UNION ALL SELECT feed || '_bookings', store_id, visit_date, size FROM all_bookings
              WHERE feed = 'hpg' OR visit_date NOT BETWEEN '2016-07-26' AND '2016-10-26'
    UNION ALL SELECT 'air_bookings', air_store_id, visit_date, guests FROM booking_outage_repair
              WHERE source <> 'feed'
    UNION ALL SELECT 'requests', air_store_id, visit_date, NULL FROM requested_days
    UNION ALL SELECT feed || '_stores', store_id, NULL, NULL FROM store_catalogue_clean
)
SELECT table_name, count(*) AS row_count, count(DISTINCT store_id) AS store_count,
       min(visit_date) AS first_date, max(visit_date) AS last_date, sum(size)::BIGINT AS guests
FROM stored GROUP BY ALL
