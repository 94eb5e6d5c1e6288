WITH ring_areas AS (
    SELECT id, if(ring_no = 1, 1, -1) * abs(sum((x2 - x1) * (y1 + y2) / 2)) AS square_degrees
    FROM edges WHERE source = 'barrios' GROUP BY id, member_no, ring_no
)
SELECT *, total_eventos / nullif(area_km2, 0) AS events_per_km2
FROM (
    SELECT feature_no, nombre AS barrio,
        (SELECT coalesce(sum(square_degrees), 0) * 111.2 * 91.5
            FROM ring_areas WHERE id = feature_no) AS area_km2,
        (SELECT count(*) FROM silver WHERE silver.feature_no = barrios.feature_no) AS total_eventos
    FROM barrios
)
