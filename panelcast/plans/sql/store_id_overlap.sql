WITH ids AS (
    SELECT 'air' AS feed, 'air_visit_data' AS name, air_store_id AS id FROM air_visit_data
    UNION ALL SELECT 'air', 'air_reserve', air_store_id FROM air_reserve
    UNION ALL SELECT 'air', 'air_store_info', air_store_id FROM air_store_info
    UNION ALL SELECT 'air', 'store_id_relation', air_store_id FROM store_id_relation
    UNION ALL SELECT 'air', 'sample_submission', if(contains(id, '_'), regexp_extract(id, '^(.*)_', 1), NULL)
              FROM sample_submission
    UNION ALL SELECT 'hpg', 'hpg_reserve', hpg_store_id FROM hpg_reserve
    UNION ALL SELECT 'hpg', 'hpg_store_info', hpg_store_id FROM hpg_store_info
    UNION ALL SELECT 'hpg', 'store_id_relation', hpg_store_id FROM store_id_relation
),
sets AS (SELECT feed, name, count(*) AS n, list_distinct(list(id)) AS ids FROM ids GROUP BY ALL)
SELECT a.feed, a.name AS left_table, b.name AS right_table, a.n AS left_rows, len(a.ids) AS left_ids,
       len(b.ids) AS right_ids, len(list_intersect(a.ids, b.ids)) AS common_ids,
       left_ids - common_ids AS left_only_ids
FROM sets a JOIN sets b ON a.feed = b.feed AND a.name <> b.name
