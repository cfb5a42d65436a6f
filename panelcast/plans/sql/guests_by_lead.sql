WITH counted AS (
    SELECT * FROM all_bookings WHERE feed = 'hpg' OR visit_date NOT BETWEEN '2016-07-26' AND '2016-10-26'
),
netted AS (
    SELECT feed, store_id, air_store_id, visit_date, visit_date - reserve_datetime::DATE AS ahead,
           if(feed = 'hpg' AND EXISTS (
               SELECT 1 FROM counted a
               WHERE a.feed = 'air' AND a.air_store_id = b.air_store_id AND a.visit_datetime = b.visit_datetime
                 AND a.reserve_datetime = b.reserve_datetime AND a.reserve_visitors = b.reserve_visitors
           ), 0, size) AS size
    FROM counted b
)
SELECT feed, store_id, air_store_id, visit_date, h::INT AS lead_days, sum(size)::BIGINT AS guests,
       sum(if(ahead >= h, size, 0))::BIGINT AS known
FROM netted, range(1, 40) leads(h) GROUP BY ALL
