SELECT event_id, user_id, "timestamp", latitude, longitude, device_type, app_version,
    kafka_timestamp, event_ts, year(event_ts)::INT AS year, month(event_ts)::INT AS month,
    day(event_ts)::INT AS day, hour(event_ts)::INT AS hour, fecha, hora_del_dia, dia_semana,
    nombre, edad, rango_etario, genero, segmento, fecha_alta, provincia, barrio, comuna
FROM silver
