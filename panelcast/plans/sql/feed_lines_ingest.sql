WITH split AS (
    SELECT *, feed = 'air_visit_data' AS is_report,
           [if(regexp_full_match(x, '"([^"]|"")*"'), replace(x[2:-2], '""', '"'), x)
            FOR x IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS f
    FROM feed_lines
),
typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(f[2], '\d{4}-\d\d-\d\d' || if(is_report, '', ' \d\d:\d\d:\d\d'))
                THEN try_strptime(f[2], ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S']) END AS visit,
           CASE WHEN regexp_full_match(f[3], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                THEN try_strptime(f[3], '%Y-%m-%d %H:%M:%S') END AS booked
    FROM split
),
judged AS (
    SELECT *, CASE WHEN coalesce(raw_line, '') = '' THEN 'blank'
                   WHEN f[1] IN ('air_store_id', 'hpg_store_id') THEN 'header'
                   WHEN len(f) <> if(is_report, 3, 4) THEN 'bad_fields'
                   WHEN f[1] = '' THEN 'bad_id'
                   WHEN visit IS NULL OR (NOT is_report AND f[3] <> '' AND booked IS NULL) THEN 'bad_date'
                   WHEN NOT regexp_full_match(f[-1], '[0-9]{0,9}') THEN 'bad_count'
                   ELSE 'ok' END AS status
    FROM typed
)
SELECT line_id, feed, status,
       if(status = 'ok', f[1], NULL) AS store_id,
       if(status = 'ok', visit::DATE, NULL) AS visit_date,
       if(status = 'ok' AND NOT is_report, visit, NULL) AS visit_datetime,
       if(status = 'ok' AND NOT is_report, booked, NULL) AS reserve_datetime,
       if(status = 'ok', try_cast(f[-1] AS BIGINT), NULL) AS guests
FROM judged
