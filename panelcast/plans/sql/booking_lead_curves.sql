WITH curves AS (
    SELECT feed, store_id, visit_date, guests, list(known ORDER BY lead_days) AS c
    FROM guests_by_lead GROUP BY ALL
)
SELECT feed, store_id, visit_date, guests,
       c[1] AS guests_1, c[2] AS guests_2, c[3] AS guests_3, c[4] AS guests_4, c[5] AS guests_5,
       c[6] AS guests_6, c[7] AS guests_7, c[8] AS guests_8, c[9] AS guests_9, c[10] AS guests_10,
       c[11] AS guests_11, c[12] AS guests_12, c[13] AS guests_13, c[14] AS guests_14, c[15] AS guests_15,
       c[16] AS guests_16, c[17] AS guests_17, c[18] AS guests_18, c[19] AS guests_19, c[20] AS guests_20,
       c[21] AS guests_21, c[22] AS guests_22, c[23] AS guests_23, c[24] AS guests_24, c[25] AS guests_25,
       c[26] AS guests_26, c[27] AS guests_27, c[28] AS guests_28, c[29] AS guests_29, c[30] AS guests_30,
       c[31] AS guests_31, c[32] AS guests_32, c[33] AS guests_33, c[34] AS guests_34, c[35] AS guests_35,
       c[36] AS guests_36, c[37] AS guests_37, c[38] AS guests_38, c[39] AS guests_39
FROM curves
