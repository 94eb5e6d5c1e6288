WITH streamed AS (
    FROM (
        SELECT DISTINCT ON (event_id) * FROM topic_accepted
        ORDER BY kafka_timestamp, user_id, "timestamp", latitude, longitude
    )
    JOIN app_users USING (user_id) JOIN barrio_at USING (latitude, longitude)
    WHERE barrio IS NOT NULL
)
SELECT barrio, segmento AS segmento_objetivo, hour(event_ts)::TEXT AS franja_horaria,
    count(*) AS total_eventos
FROM streamed WHERE segmento = 'Premium' AND hour(event_ts) NOT BETWEEN 6 AND 21 GROUP BY ALL
UNION ALL
SELECT barrio, rango_etario, dayname(event_ts), count(*)
FROM streamed WHERE rango_etario = 'Joven' AND isodow(event_ts) >= 6 GROUP BY ALL
