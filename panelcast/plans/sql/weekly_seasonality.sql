SELECT source, month(visit_date)::INT AS month, (isodow(visit_date) - 1)::INT AS day_of_week,
       count(*) AS row_count, avg(guests) AS mean_guests
FROM feed_activity WHERE guests IS NOT NULL GROUP BY ALL
