WITH spans AS (
    SELECT air_store_id, min(visit_date) AS first_booked, max(visit_date) AS last_booked
    FROM store_lead_totals GROUP BY ALL
),
days AS (
    SELECT *, coalesce(curve, list_resize([0], 39, 0)) AS c
    FROM visit_panel
    LEFT JOIN spans USING (air_store_id)
    LEFT JOIN primary_stores USING (air_store_id)
    LEFT JOIN store_lead_totals USING (air_store_id, visit_date)
    LEFT JOIN (SELECT * FROM city_booking_curves WHERE lead_days = 1) USING (city, visit_date)
)
SELECT air_store_id, visit_date,
       (visit_date BETWEEN '2016-07-26' AND '2016-10-26' OR first_booked IS NULL
           OR visit_date NOT BETWEEN first_booked AND last_booked)::INT AS reservation_impossibility_flag,
       c[1] AS total_reservations, coalesce(total_mean, 0) AS total_reservations_nbrs,
       c[1] AS total_reservations_1, c[2] AS total_reservations_2, c[3] AS total_reservations_3,
       c[4] AS total_reservations_4, c[5] AS total_reservations_5, c[6] AS total_reservations_6,
       c[7] AS total_reservations_7, c[8] AS total_reservations_8, c[9] AS total_reservations_9,
       c[10] AS total_reservations_10, c[11] AS total_reservations_11, c[12] AS total_reservations_12,
       c[13] AS total_reservations_13, c[14] AS total_reservations_14, c[15] AS total_reservations_15,
       c[16] AS total_reservations_16, c[17] AS total_reservations_17, c[18] AS total_reservations_18,
       c[19] AS total_reservations_19, c[20] AS total_reservations_20, c[21] AS total_reservations_21,
       c[22] AS total_reservations_22, c[23] AS total_reservations_23, c[24] AS total_reservations_24,
       c[25] AS total_reservations_25, c[26] AS total_reservations_26, c[27] AS total_reservations_27,
       c[28] AS total_reservations_28, c[29] AS total_reservations_29, c[30] AS total_reservations_30,
       c[31] AS total_reservations_31, c[32] AS total_reservations_32, c[33] AS total_reservations_33,
       c[34] AS total_reservations_34, c[35] AS total_reservations_35, c[36] AS total_reservations_36,
       c[37] AS total_reservations_37, c[38] AS total_reservations_38, c[39] AS total_reservations_39
FROM days
