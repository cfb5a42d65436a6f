WITH stores AS (
    SELECT * FROM booked_spans, (VALUES (1000, 0), (60, 0), (14, 14)) settings(days_before, days_after)
    WHERE first_primary IS NOT NULL
),
days AS (
    SELECT *, unnest(generate_series(first_primary, last_booked, INTERVAL 1 DAY))::DATE AS day FROM stores
),
evidence AS (
    SELECT d.air_store_id, days_before, isodow(day) AS weekday, count(*) AS n,
           avg(coalesce(reserve_visitors, 0)) AS mean
    FROM days d LEFT JOIN air_reserve a ON a.air_store_id = d.air_store_id AND visit_datetime::DATE = day
    WHERE DATE '2016-07-26' - day BETWEEN 1 AND days_before OR day - DATE '2016-10-26' BETWEEN 1 AND days_after
    GROUP BY ALL
),
outage AS (
    SELECT stores.*, DATE '2016-07-26' + i::INT AS visit_date, isodow(visit_date) AS weekday
    FROM stores, range(93) offsets(i)
)
SELECT days_before, days_after, air_store_id, visit_date, coalesce(n, 0) AS evidence_count,
       if(visit_date > last_booked, 0, coalesce(round_even(mean, 0), 0))::BIGINT AS guests
FROM outage LEFT JOIN evidence USING (air_store_id, days_before, weekday)
