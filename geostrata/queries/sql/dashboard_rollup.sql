SELECT CASE grouping(comuna, barrio, fecha)
        WHEN 0 THEN 'day' WHEN 1 THEN 'barrio' WHEN 3 THEN 'comuna' ELSE 'city' END AS grain,
    comuna, barrio, fecha, count(*) AS total_eventos, count(DISTINCT user_id) AS usuarios_unicos
FROM located
GROUP BY ROLLUP (comuna, barrio, fecha)
HAVING count(*) > 0
