SELECT event_ts::DATE AS fecha, barrio, comuna,
    count(*) AS total_eventos, count(DISTINCT user_id) AS usuarios_unicos
FROM merged_events JOIN barrio_at USING (latitude, longitude)
WHERE barrio IS NOT NULL
GROUP BY ALL
