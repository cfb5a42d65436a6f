WITH firsts AS (SELECT source, store_id, min(visit_date) AS first_date FROM feed_activity GROUP BY ALL),
days AS (SELECT source, visit_date, count(DISTINCT store_id) AS reporting_stores FROM feed_activity GROUP BY ALL)
SELECT d.source, visit_date, reporting_stores, count(*) AS known_stores,
       100 * reporting_stores / count(*) AS percentage
FROM days d JOIN firsts f ON f.source = d.source AND first_date <= visit_date
GROUP BY d.source, visit_date, reporting_stores
