WITH visitors AS (
    SELECT id AS fence_id, user_id, segmento, count(*) AS n, count(DISTINCT fecha) AS dates
    FROM silver JOIN inside USING (latitude, longitude)
    WHERE source = 'geofences'
    GROUP BY ALL
)
SELECT fence_id, nombre, coalesce(sum(n), 0)::BIGINT AS total_eventos,
    count(user_id) AS usuarios_unicos, count(*) FILTER (segmento = 'Premium') AS premium_users,
    count(*) FILTER (dates >= 2) AS returning_users
FROM geofences LEFT JOIN visitors USING (fence_id)
GROUP BY fence_id, nombre
