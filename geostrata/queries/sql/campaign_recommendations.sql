SELECT barrio, segmento_objetivo, franja_horaria, campana_recomendada, justificacion
FROM rule_slots JOIN (VALUES
    ('Premium', 'Productos de inversión', 'Alta actividad Premium en horario nocturno'),
    ('Joven', 'Beneficios en consumo', 'Alta actividad de jóvenes en fin de semana')
) AS texts(segmento_objetivo, campana_recomendada, justificacion) USING (segmento_objetivo)
