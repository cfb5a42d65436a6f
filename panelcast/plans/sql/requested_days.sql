SELECT id, regexp_extract(id, '^(.*)_[^_]*$', 1) AS air_store_id,
       try_cast(regexp_extract(id, '_(\d{4}-\d\d-\d\d)$', 1) AS DATE) AS visit_date
FROM sample_submission
WHERE visit_date IS NOT NULL
