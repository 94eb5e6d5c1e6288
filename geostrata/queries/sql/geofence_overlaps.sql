WITH fence_edges AS (FROM edges WHERE source = 'geofences'),
meetings AS (
    SELECT a.id AS one, b.id AS other
    FROM fence_edges AS a JOIN fence_edges AS b
        ON least(a.y1, a.y2) <= greatest(b.y1, b.y2) AND least(b.y1, b.y2) <= greatest(a.y1, a.y2)
    WHERE least(a.x1, a.x2) <= greatest(b.x1, b.x2) AND least(b.x1, b.x2) <= greatest(a.x1, a.x2)
        AND sign((a.x2 - a.x1) * (b.y1 - a.y1) - (a.y2 - a.y1) * (b.x1 - a.x1))
            * sign((a.x2 - a.x1) * (b.y2 - a.y1) - (a.y2 - a.y1) * (b.x2 - a.x1)) <= 0
        AND sign((b.x2 - b.x1) * (a.y1 - b.y1) - (b.y2 - b.y1) * (a.x1 - b.x1))
            * sign((b.x2 - b.x1) * (a.y2 - b.y1) - (b.y2 - b.y1) * (a.x2 - b.x1)) <= 0
    UNION
    SELECT corner.id, e.id
    FROM (SELECT DISTINCT id, x1 AS x, y1 AS y FROM fence_edges) AS corner
    JOIN fence_edges AS e ON y >= least(y1, y2) AND y < greatest(y1, y2)
    WHERE x - x1 < (x2 - x1) * (y - y1) / (y2 - y1)
    GROUP BY corner.id, x, y, e.id, member_no
    HAVING count(*) % 2 = 1
)
SELECT DISTINCT a.fence_id AS fence_a, b.fence_id AS fence_b, a.nombre AS name_a, b.nombre AS name_b
FROM meetings
JOIN geofences AS a ON a.fence_id = least(one, other)
JOIN geofences AS b ON b.fence_id = greatest(one, other)
WHERE one != other
