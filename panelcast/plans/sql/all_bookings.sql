SELECT 'air' AS feed, air_store_id AS store_id, air_store_id, visit_datetime, reserve_datetime,
       reserve_visitors, visit_datetime::DATE AS visit_date, coalesce(reserve_visitors, 0) AS size
FROM air_reserve
UNION ALL
SELECT 'hpg', hpg_store_id, air_store_id, visit_datetime, reserve_datetime,
       reserve_visitors, visit_datetime::DATE, coalesce(reserve_visitors, 0)
FROM hpg_reserve LEFT JOIN store_id_relation USING (hpg_store_id)
