WITH cells AS (
    SELECT 'air_visit_data' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM air_visit_data)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'air_reserve', * FROM (SELECT COLUMNS(*)::VARCHAR FROM air_reserve)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'hpg_reserve', * FROM (SELECT COLUMNS(*)::VARCHAR FROM hpg_reserve)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'store_id_relation', * FROM (SELECT COLUMNS(*)::VARCHAR FROM store_id_relation)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'air_store_info', * FROM (SELECT COLUMNS(*)::VARCHAR FROM air_store_info)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'hpg_store_info', * FROM (SELECT COLUMNS(*)::VARCHAR FROM hpg_store_info)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'date_info', * FROM (SELECT COLUMNS(*)::VARCHAR FROM date_info)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'sample_submission', * FROM (SELECT COLUMNS(*)::VARCHAR FROM sample_submission)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count
FROM cells GROUP BY ALL
