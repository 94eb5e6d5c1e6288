SELECT rule_id, barrio,
    if(metrica = 'segment_hour', hora_del_dia::TEXT, dia_semana) AS franja_horaria,
    objetivo AS segmento_objetivo, campana AS campana_recomendada, justificacion,
    count(*) AS total_eventos
FROM located JOIN campaign_rules
    ON metrica = 'segment_hour' AND objetivo = segmento
        AND list_contains(franjas, hora_del_dia::TEXT)
    OR metrica = 'age_weekday' AND objetivo = rango_etario AND list_contains(franjas, dia_semana)
GROUP BY ALL
HAVING count(*) >= coalesce(min(min_eventos), 1)
