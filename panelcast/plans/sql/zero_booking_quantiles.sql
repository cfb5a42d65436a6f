WITH kept AS (
    SELECT visitors, reservation_impossibility_flag AS impossible
    FROM visit_panel JOIN store_booking_features USING (air_store_id, visit_date),
         (SELECT quantile_cont(visitors, 0.25) AS q1, quantile_cont(visitors, 0.75) AS q3 FROM visit_panel)
    WHERE visitors > q1 - (q3 - q1) AND visitors < q3 + (q3 - q1) AND total_reservations = 0
),
samples AS (SELECT impossible, list(visitors ORDER BY visitors) AS v FROM kept GROUP BY ALL),
points AS (
    SELECT p, impossible, p * (len(v) - 1) // 100 + 1 AS i, p * (len(v) - 1) % 100 / 100 AS part,
           v[i] + part * (coalesce(v[i + 1], v[i]) - v[i]) AS value
    FROM range(1, 100) percentiles(p) LEFT JOIN samples ON true
)
SELECT p::INT AS percentile, max(value) FILTER (impossible = 1) AS visitors_impossible,
       max(value) FILTER (impossible = 0) AS visitors_possible
FROM points GROUP BY p
