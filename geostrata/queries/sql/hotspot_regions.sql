WITH RECURSIVE hot AS (
    SELECT floor(latitude * 1000)::BIGINT AS y, floor(longitude * 1000)::BIGINT AS x,
        count(*) AS n, count(DISTINCT user_id) AS users
    FROM events
    GROUP BY 1, 2
    QUALIFY users >= 2 * avg(users) OVER ()
),
reached AS (
    SELECT y, x, [y, x] AS origin FROM hot
    UNION
    SELECT hot.y, hot.x, origin
    FROM reached, range(-1, 2) AS ys(dy), range(-1, 2) AS xs(dx), hot
    WHERE hot.y = reached.y + dy AND hot.x = reached.x + dx
)
SELECT y AS cell_y, x AS cell_x, users AS usuarios_unicos, root[1] AS region_y, root[2] AS region_x,
    count(*) OVER (PARTITION BY root) AS region_cells,
    (sum(n) OVER (PARTITION BY root))::BIGINT AS region_events
FROM hot JOIN (SELECT y, x, min(origin) AS root FROM reached GROUP BY ALL) USING (y, x)
