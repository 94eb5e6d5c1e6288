SELECT DISTINCT ON (segmento_objetivo, user_id) *,
    (sum(slot_events) OVER (PARTITION BY segmento_objetivo, user_id))::BIGINT AS total_eventos
FROM (
    SELECT segmento_objetivo, user_id, barrio, franja_horaria, count(*) AS slot_events
    FROM rule_matches GROUP BY ALL
)
ORDER BY slot_events DESC, barrio, franja_horaria
