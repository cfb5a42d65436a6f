WITH rated AS (
    SELECT *, avg((visitors <> 0)::INT) OVER (PARTITION BY air_store_id, isodow(visit_date)) AS rate
    FROM visit_panel
)
SELECT air_store_id, visit_date, open_date, (open_date >= visit_date - INTERVAL 6 MONTH)::INT AS opened_recently,
       if(count(*) OVER weeks = 4, (median(visitors) OVER weeks > 0.5)::INT, NULL) AS open_usually,
       (rate >= max(rate) OVER store / 2 - 1e-12)::INT AS open_usually_static,
       coalesce(visit_date > max(visit_date) FILTER (visitors <> 0) OVER store, false)::INT AS closed
FROM rated
WINDOW store AS (PARTITION BY air_store_id),
       weeks AS (PARTITION BY air_store_id, isodow(visit_date) ORDER BY visit_date
                 ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
