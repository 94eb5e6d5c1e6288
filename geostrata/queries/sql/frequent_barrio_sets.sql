WITH RECURSIVE visitors AS (SELECT DISTINCT user_id, barrio FROM located),
total AS (SELECT count(DISTINCT user_id) AS n FROM visitors),
holders AS (
    SELECT user_id, [barrio] AS barrio_set FROM visitors
    UNION ALL
    SELECT user_id, list_append(barrio_set, barrio)
    FROM holders JOIN visitors USING (user_id), total
    WHERE barrio > barrio_set[-1]
    QUALIFY count(*) OVER (PARTITION BY barrio_set, barrio) >= greatest(5, n / 50)
)
SELECT barrio_set, len(barrio_set)::INT AS set_size, count(*) AS n_users,
    count(*) / min(n) AS support
FROM holders, total
WHERE len(barrio_set) >= 2
GROUP BY barrio_set
