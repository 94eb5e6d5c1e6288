WITH homes AS (
    SELECT DISTINCT ON (user_id) user_id, barrio AS home_barrio
    FROM located WHERE hora_del_dia NOT BETWEEN 6 AND 21
    GROUP BY user_id, barrio ORDER BY count(DISTINCT fecha) DESC, count(*) DESC, barrio
),
visitors AS (
    SELECT DISTINCT id AS fence_id, user_id
    FROM events JOIN inside USING (latitude, longitude) WHERE source = 'geofences'
)
SELECT fence_id, home_barrio, count(*) AS n_visitors,
    count(*) / sum(count(*)) OVER (PARTITION BY fence_id) AS visitor_share
FROM visitors LEFT JOIN homes USING (user_id)
GROUP BY fence_id, home_barrio
