SELECT barrio, segmento_objetivo, franja_horaria, run_date, min(run_date + ahead::INT) AS next_date
FROM rule_slots, (SELECT max(kafka_timestamp)::DATE AS run_date FROM bronze_events),
    range(1, 8) AS days(ahead)
WHERE segmento_objetivo = 'Premium' OR dayname(run_date + ahead::INT) = franja_horaria
GROUP BY ALL
