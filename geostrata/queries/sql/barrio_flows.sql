SELECT previous_barrio AS origin_barrio, barrio AS destination_barrio,
    hour(previous_ts)::INT AS hora_del_dia, count(*) AS moves,
    count(DISTINCT user_id) AS usuarios_unicos, avg(gap_seconds) AS mean_seconds
FROM barrio_steps
WHERE previous_barrio != barrio AND gap_seconds <= 7200
GROUP BY 1, 2, 3
