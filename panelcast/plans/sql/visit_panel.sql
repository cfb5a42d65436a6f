WITH reports AS (SELECT DISTINCT * FROM air_visit_data),
stores AS (SELECT air_store_id, min(visit_date) AS open_date FROM reports GROUP BY ALL),
grid AS (
    SELECT air_store_id, open_date,
           unnest(generate_series(open_date, (SELECT max(visit_date) FROM reports), INTERVAL 1 DAY))::DATE
               AS visit_date
    FROM stores
)
SELECT g.air_store_id, g.visit_date, coalesce(r.visitors, 0) AS visitors,
       r.air_store_id IS NOT NULL AS reported, g.open_date
FROM grid g LEFT JOIN reports r ON r.air_store_id = g.air_store_id AND r.visit_date = g.visit_date
