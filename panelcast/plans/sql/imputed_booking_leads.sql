WITH own AS (
    SELECT air_store_id, least(greatest(visit_datetime::DATE - reserve_datetime::DATE, 0), 39)::INT AS lead_days,
           sum(reserve_visitors) AS weight
    FROM air_reserve
    WHERE visit_datetime::DATE NOT BETWEEN '2016-07-26' AND '2016-10-26'
      AND reserve_datetime IS NOT NULL AND reserve_visitors > 0
    GROUP BY ALL
),
fallback AS (
    SELECT lead_days, sum(weight) AS weight, 'pooled' AS basis FROM own GROUP BY lead_days
    UNION ALL
    SELECT 0, 1, 'none' WHERE NOT EXISTS (SELECT * FROM own)
),
estimates AS (
    SELECT air_store_id, visit_date, guests AS amount FROM booking_outage_repair WHERE source IN ('scaled', 'weekday')
),
quotas AS (
    SELECT *, amount * weight // sum(weight) OVER w AS whole, amount * weight % sum(weight) OVER w AS remainder
    FROM (
        SELECT *, 'store' AS basis FROM estimates JOIN own USING (air_store_id)
        UNION ALL BY NAME
        SELECT * FROM (SELECT * FROM estimates ANTI JOIN own USING (air_store_id)), fallback
    )
    WINDOW w AS (PARTITION BY air_store_id, visit_date)
),
shares AS (
    SELECT air_store_id, visit_date, lead_days, basis,
           (whole + (row_number() OVER (w ORDER BY remainder DESC, lead_days) <= amount - sum(whole) OVER w)::INT)::BIGINT
               AS guests
    FROM quotas
    WINDOW w AS (PARTITION BY air_store_id, visit_date)
)
SELECT *, sum(guests) OVER (PARTITION BY air_store_id, visit_date ORDER BY lead_days DESC)::BIGINT AS known_guests
FROM shares WHERE guests > 0
