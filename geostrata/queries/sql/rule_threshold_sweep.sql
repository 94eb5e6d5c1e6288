SELECT rule AS segmento_objetivo, min_events, count(n) AS recommendations,
    count(DISTINCT barrio) AS n_barrios, coalesce(sum(n), 0)::BIGINT AS total_eventos
FROM unnest(['Premium', 'Joven']) AS rules(rule)
CROSS JOIN unnest([1, 3, 10, 30, 100, 1000, 10000]) AS thresholds(min_events)
LEFT JOIN rule_slots ON rule_slots.segmento_objetivo = rule AND n >= min_events
GROUP BY rule, min_events
