WITH visits AS (
    SELECT *, min(fecha) OVER (PARTITION BY barrio, user_id) AS first_date
    FROM (SELECT DISTINCT barrio, user_id, fecha FROM located WHERE fecha IS NOT NULL)
)
SELECT days.barrio, days.fecha, count(*) FILTER (visits.fecha = days.fecha) AS users_1d,
    count(DISTINCT user_id) AS users_7d, count(*) FILTER (first_date = days.fecha) AS new_users
FROM (SELECT DISTINCT barrio, fecha FROM visits) AS days
JOIN visits ON visits.barrio = days.barrio AND visits.fecha BETWEEN days.fecha - 6 AND days.fecha
GROUP BY days.barrio, days.fecha
