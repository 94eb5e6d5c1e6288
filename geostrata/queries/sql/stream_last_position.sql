SELECT DISTINCT ON (user_id) user_id, event_id, event_ts, latitude, longitude, barrio
FROM accepted LEFT JOIN barrio_at USING (latitude, longitude)
WHERE event_ts <= kafka_timestamp
ORDER BY event_ts DESC, event_id DESC, latitude DESC, longitude DESC
