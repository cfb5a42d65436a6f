WITH marked AS (
    SELECT h.*, r.air_store_id, EXISTS (
        SELECT 1 FROM air_reserve a
        WHERE a.air_store_id = r.air_store_id AND a.visit_datetime = h.visit_datetime
          AND a.reserve_datetime = h.reserve_datetime AND a.reserve_visitors = h.reserve_visitors
    ) AS repeated
    FROM hpg_reserve h LEFT JOIN store_id_relation r USING (hpg_store_id)
)
SELECT hpg_store_id, air_store_id, visit_datetime, reserve_datetime,
       if(repeated, 0, reserve_visitors) AS reserve_visitors, repeated
FROM marked
