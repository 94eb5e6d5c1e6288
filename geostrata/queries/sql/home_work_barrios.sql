WITH homes AS (
    SELECT DISTINCT ON (user_id) user_id, barrio AS home_barrio
    FROM located WHERE hora_del_dia NOT BETWEEN 6 AND 21
    GROUP BY user_id, barrio ORDER BY count(DISTINCT fecha) DESC, count(*) DESC, barrio
),
works AS (
    SELECT DISTINCT ON (user_id) user_id, barrio AS work_barrio
    FROM located WHERE hora_del_dia BETWEEN 9 AND 17 AND isodow(event_ts) <= 5
    GROUP BY user_id, barrio ORDER BY count(DISTINCT fecha) DESC, count(*) DESC, barrio
)
SELECT home_barrio, work_barrio, count(*) AS n_users
FROM homes FULL JOIN works USING (user_id)
GROUP BY ALL
