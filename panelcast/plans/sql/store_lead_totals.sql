WITH totals AS (
    SELECT air_store_id, visit_date, lead_days, sum(known)::BIGINT AS known
    FROM guests_by_lead WHERE air_store_id IS NOT NULL GROUP BY ALL
)
SELECT air_store_id, visit_date, list(known ORDER BY lead_days) AS curve FROM totals GROUP BY ALL
