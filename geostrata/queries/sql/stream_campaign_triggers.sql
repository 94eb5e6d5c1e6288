SELECT DISTINCT ON (user_id, segmento_objetivo, fecha)
    user_id, segmento_objetivo, event_ts::DATE AS fecha, event_ts AS triggered_at, event_id, barrio
FROM accepted JOIN app_users USING (user_id) JOIN barrio_at USING (latitude, longitude),
    unnest(['Premium', 'Joven']) AS rules(segmento_objetivo)
WHERE barrio IS NOT NULL AND CASE segmento_objetivo
    WHEN 'Premium' THEN segmento = 'Premium' AND hour(event_ts) NOT BETWEEN 6 AND 21
    ELSE rango_etario = 'Joven' AND isodow(event_ts) >= 6 END
ORDER BY event_ts, event_id, barrio
