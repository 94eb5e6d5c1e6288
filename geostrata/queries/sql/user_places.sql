WITH RECURSIVE placed AS (
    SELECT *, floor(latitude * 1000)::BIGINT AS y, floor(longitude * 1000)::BIGINT AS x
    FROM events WHERE event_ts IS NOT NULL
),
revisited AS (SELECT user_id, y, x FROM placed GROUP BY ALL HAVING count(DISTINCT fecha) >= 2),
reached AS (
    SELECT user_id, y, x, [y, x] AS origin FROM revisited
    UNION
    SELECT cell.user_id, cell.y, cell.x, origin
    FROM reached, range(-1, 2) AS ys(dy), range(-1, 2) AS xs(dx), revisited AS cell
    WHERE cell.user_id = reached.user_id AND cell.y = reached.y + dy AND cell.x = reached.x + dx
)
SELECT user_id, root[1] AS cell_y, root[2] AS cell_x, count(DISTINCT [y, x]) AS n_cells,
    count(*) AS n_events, count(DISTINCT fecha) AS active_days,
    avg(latitude) AS latitude, avg(longitude) AS longitude
FROM placed
JOIN (SELECT user_id, y, x, min(origin) AS root FROM reached GROUP BY ALL) USING (user_id, y, x)
GROUP BY user_id, root
