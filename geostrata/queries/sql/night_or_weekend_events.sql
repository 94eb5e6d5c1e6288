SELECT event_id, segmento, rango_etario, hora_del_dia, dia_semana, barrio
FROM silver
WHERE hora_del_dia NOT BETWEEN 6 AND 21 OR isodow(event_ts) >= 6
