WITH segments AS (
    SELECT event_id, barrios.feature_no, barrios.nombre,
        (x1 - longitude) * 91500 AS x, (y1 - latitude) * 111200 AS y,
        (x2 - x1) * 91500 AS dx, (y2 - y1) * 111200 AS dy,
        least(1, greatest(0, -(x * dx + y * dy) / nullif(dx * dx + dy * dy, 0))) AS along
    FROM silver, edges JOIN barrios ON source = 'barrios' AND id = barrios.feature_no
    WHERE barrio IS NULL AND barrios.nombre IS NOT NULL
),
tied AS (
    SELECT event_id, feature_no, nombre,
        min(sqrt((x + along * dx) ** 2 + (y + along * dy) ** 2)) AS distance
    FROM segments
    GROUP BY event_id, feature_no, nombre
    QUALIFY distance <= min(distance) OVER (PARTITION BY event_id) + 0.001
)
SELECT event_id, latitude, longitude, arg_min(tied.nombre, tied.feature_no) AS nearest_barrio,
    if(min(distance) < 0.001, 0, min(distance)) AS distance_m
FROM silver LEFT JOIN tied USING (event_id)
WHERE barrio IS NULL
GROUP BY ALL
