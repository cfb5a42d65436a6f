SELECT * FROM requested_days JOIN primary_stores USING (air_store_id)
WHERE visit_date IN (SELECT calendar_date FROM date_info)
  AND visit_date > (SELECT max(visit_date) FROM air_visit_data)
