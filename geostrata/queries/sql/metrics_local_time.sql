SELECT local_ts::DATE AS fecha, hour(local_ts)::INT AS hora_del_dia, barrio,
    dayname(local_ts) AS dia_semana, count(*) AS total_eventos,
    count(DISTINCT user_id) AS usuarios_unicos
FROM (SELECT barrio, user_id, event_ts - INTERVAL 3 HOURS AS local_ts FROM located)
WHERE local_ts IS NOT NULL
GROUP BY ALL
