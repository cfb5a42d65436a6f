WITH rates AS (
    SELECT air_store_id, period_days, count(*) FILTER (visitors = 0) / count(*) AS max_zero_rate,
           ((visit_date - open_date) % period_days)::INT AS phase
    FROM visit_panel, (VALUES (7), (14)) periods(period_days) GROUP BY ALL
)
SELECT * FROM rates
QUALIFY row_number() OVER (PARTITION BY air_store_id, period_days ORDER BY max_zero_rate DESC, phase) = 1
