SELECT event_id, user_id, event_ts, repair, new_lat AS latitude, new_lon AS longitude, barrio
FROM (
    SELECT DISTINCT ON (event_id) * FROM repairs ANTI JOIN accepted USING (event_id)
    ORDER BY kafka_timestamp, user_id, "timestamp", latitude, longitude, device_type, app_version,
        event_ts
)
LEFT JOIN barrio_at ON barrio_at.latitude = new_lat AND barrio_at.longitude = new_lon
