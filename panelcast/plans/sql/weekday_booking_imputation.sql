SELECT air_store_id, visit_date, evidence_count, guests FROM weekday_estimates WHERE days_before = 60
