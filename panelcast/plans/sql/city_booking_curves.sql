SELECT city, visit_date, lead_days, coalesce(avg(known) FILTER (feed = 'air'), 0) AS air_mean,
       coalesce(avg(known) FILTER (feed = 'hpg'), 0) AS hpg_mean, air_mean + hpg_mean AS total_mean
FROM guests_by_lead JOIN store_catalogue_clean USING (feed, store_id)
WHERE city IS NOT NULL
GROUP BY city, visit_date, lead_days
