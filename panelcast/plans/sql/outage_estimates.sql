WITH scaled AS (
    SELECT air_store_id, visit_date,
           if(guests = 0, 1, guests) * coalesce(scale, (SELECT max(overall_median) FROM feed_scale_factors), 1) AS x
    FROM daily_bookings LEFT JOIN feed_scale_factors USING (air_store_id)
    WHERE feed = 'hpg' AND in_outage AND air_store_id IS NOT NULL
)
SELECT days_before, air_store_id, visit_date,
       if(abs(x - floor(x) - 0.5) <= 1e-9, floor(x) + floor(x) % 2, round(x))::BIGINT AS guests,
       'scaled' AS source
FROM scaled, (VALUES (1000), (60), (14)) settings(days_before)
UNION ALL
SELECT days_before, air_store_id, visit_date, guests, 'weekday'
FROM weekday_estimates ANTI JOIN scaled USING (air_store_id)
