WITH days AS (
    SELECT visit_date, in_outage, avg(guests) FILTER (feed = 'air') AS air_daily,
           avg(guests) FILTER (feed = 'hpg') AS hpg_daily
    FROM daily_bookings GROUP BY ALL
)
SELECT visit_date, air_daily, hpg_daily,
       (SELECT nullif(corr(air_daily, hpg_daily), 'NaN') FROM days) AS correlation,
       (SELECT nullif(corr(air_daily, hpg_daily), 'NaN') FROM days WHERE NOT in_outage)
           AS correlation_outside_outage
FROM days
