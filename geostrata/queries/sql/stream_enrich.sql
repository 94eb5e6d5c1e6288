SELECT event_id, user_id, event_ts, event_ts::DATE AS fecha, hour(event_ts)::INT AS hora_del_dia,
    dayname(event_ts) AS dia_semana, nombre, segmento, rango_etario, barrio, comuna
FROM accepted
LEFT JOIN app_users USING (user_id)
LEFT JOIN barrio_at USING (latitude, longitude)
