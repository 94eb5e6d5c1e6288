SELECT event_id, fence_id, nombre AS fence_name, coalesce(n, 0) AS n_fences
FROM events
LEFT JOIN (
    SELECT latitude, longitude, min(id) AS fence_id, count(*) AS n
    FROM inside WHERE source = 'geofences' GROUP BY ALL
) USING (latitude, longitude)
LEFT JOIN geofences USING (fence_id)
