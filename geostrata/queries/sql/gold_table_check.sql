SELECT 'metrics_by_barrio' AS table_name, count(*) AS n_rows, 5 AS n_columns FROM barrio_days
UNION ALL SELECT 'metrics_by_segment_hour', count(*), 4 FROM segment_hours
UNION ALL SELECT 'metrics_by_age_weekday', count(*), 4 FROM age_weekdays
UNION ALL SELECT 'campaign_recommendations', count(*), 5 FROM rule_slots
