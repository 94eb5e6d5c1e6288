SELECT table_name, barrio, fecha, comuna, segmento, hora_del_dia, rango_etario, dia_semana,
    segmento_objetivo, franja_horaria, total_eventos, usuarios_unicos
FROM (
    SELECT 'metrics_by_barrio' AS table_name, * FROM barrio_days
    UNION ALL BY NAME SELECT 'metrics_by_segment_hour' AS table_name, * FROM segment_hours
    UNION ALL BY NAME SELECT 'metrics_by_age_weekday' AS table_name, * FROM age_weekdays
    UNION ALL BY NAME SELECT 'campaign_recommendations' AS table_name, * FROM rule_slots
)
