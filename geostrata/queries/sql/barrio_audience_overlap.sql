WITH visitors AS (
    SELECT *, count(*) OVER (PARTITION BY barrio) AS users
    FROM (SELECT DISTINCT barrio, user_id FROM located)
)
SELECT a.barrio AS barrio_a, b.barrio AS barrio_b, a.users AS users_a, b.users AS users_b,
    count(*) AS shared_users, count(*) / (a.users + b.users - count(*)) AS jaccard
FROM visitors AS a JOIN visitors AS b ON a.user_id = b.user_id AND a.barrio < b.barrio
GROUP BY a.barrio, b.barrio, a.users, b.users
