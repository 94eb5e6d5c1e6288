SELECT * EXCLUDE (fecha, hora_del_dia, dia_semana) FROM events
