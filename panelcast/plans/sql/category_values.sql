WITH eligible AS (
    SELECT visit_date, city, air_genre_name, sum(visitors) AS served, count(*) AS n
    FROM visit_panel
    JOIN store_status_flags USING (air_store_id, visit_date)
    JOIN primary_stores USING (air_store_id)
    WHERE visitors > 0 OR open_usually = 1 GROUP BY ALL
),
overall AS (
    SELECT visit_date, sum(sum(served)) OVER earlier / sum(sum(n)) OVER earlier AS g
    FROM eligible GROUP BY visit_date
    WINDOW earlier AS (ORDER BY visit_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
own AS (
    SELECT kind, category, visit_date, sum(sum(served)) OVER earlier / sum(sum(n)) OVER earlier AS m,
           1 / (1 + exp(30 - coalesce(sum(sum(n)) OVER earlier, 0))) AS s
    FROM eligible UNPIVOT (category FOR kind IN (city, air_genre_name)) GROUP BY kind, category, visit_date
    WINDOW earlier AS (PARTITION BY kind, category ORDER BY visit_date
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT kind, category, visit_date, g, g * (1 - s) + coalesce(m, g) * s AS value
FROM own JOIN overall USING (visit_date)
