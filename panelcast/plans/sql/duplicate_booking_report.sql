SELECT coalesce(visit_date::VARCHAR, 'all') AS period, count(*) FILTER (feed = 'air') AS air_rows,
       count(*) FILTER (feed = 'hpg') AS hpg_rows, count(*) FILTER (repeated) AS duplicates,
       avg(size) FILTER (repeated) AS mean_size, duplicates / nullif(air_rows, 0) AS air_share,
       duplicates / nullif(hpg_rows, 0) AS hpg_share
FROM linked_bookings SEMI JOIN store_id_relation USING (air_store_id)
GROUP BY ROLLUP (visit_date)
