WITH doubles AS (
    SELECT air_store_id, visit_date, COLUMNS(* EXCLUDE (air_store_id, visit_date, air_genre_name, city, day_of_week))::DOUBLE
    FROM feature_table_build
)
SELECT * FROM doubles UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (air_store_id, visit_date))))
