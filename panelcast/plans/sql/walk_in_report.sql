WITH days AS (
    SELECT r.*, open_date, bookable AND net_guests = 0 AND r.visitors > 10 AS walk_in
    FROM booking_reconciliation r JOIN visit_panel USING (air_store_id, visit_date)
)
SELECT coalesce(visit_date::VARCHAR, 'all') AS period, count(*) FILTER (bookable) AS bookable_days,
       count(*) FILTER (walk_in) AS walk_in_days, count(*) FILTER (walk_in AND linked) AS linked_days,
       count(*) FILTER (walk_in AND visit_date BETWEEN '2016-07-26' AND '2016-10-26') AS outage_days,
       count(*) FILTER (walk_in AND visit_date > open_date + INTERVAL 1 MONTH) AS established_days,
       walk_in_days / nullif(bookable_days, 0) AS walk_in_share,
       median(visitors - net_guests) FILTER (net_guests <> 0) AS median_unbooked
FROM days GROUP BY ROLLUP (visit_date)
