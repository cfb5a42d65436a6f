SELECT scope, measure, count(*) FILTER (bookable OR scope = 'all') AS store_days,
       nullif(corr(guests, visitors) FILTER (bookable OR scope = 'all'), 'NaN') AS correlation
FROM booking_reconciliation UNPIVOT (guests FOR measure IN (air_guests, total_guests, net_guests)),
     (VALUES ('all'), ('bookable')) scopes(scope)
GROUP BY scope, measure
