SELECT event_id,
    CASE WHEN NOT from_topic THEN 'kept'
        WHEN event_id IN (SELECT event_id FROM events) THEN 'replaced'
        ELSE 'inserted' END AS outcome,
    user_id, kafka_timestamp, event_ts, event_ts::DATE AS fecha, segmento, barrio, comuna
FROM merged_events
LEFT JOIN app_users USING (user_id)
LEFT JOIN barrio_at USING (latitude, longitude)
