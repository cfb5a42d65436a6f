WITH ratios AS (
    SELECT h.air_store_id, coalesce(a.guests, 0) / if(h.guests = 0, 1, h.guests) AS ratio
    FROM daily_bookings h
    JOIN booked_spans s ON s.air_store_id = h.air_store_id
    LEFT JOIN daily_bookings a ON a.feed = 'air' AND a.store_id = h.air_store_id AND a.visit_date = h.visit_date
    WHERE h.feed = 'hpg' AND NOT h.in_outage
      AND h.visit_date BETWEEN first_primary AND (SELECT max(visit_datetime)::DATE FROM air_reserve)
)
SELECT air_store_id, count(*) AS day_count, avg(ratio) AS scale,
       (SELECT quantile_cont(ratio, 0.5) FROM ratios) AS overall_median
FROM ratios GROUP BY air_store_id
