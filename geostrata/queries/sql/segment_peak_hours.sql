SELECT barrio, segmento,
    row_number() OVER (PARTITION BY barrio, segmento ORDER BY total_eventos DESC, hora_del_dia)::INT
        AS place,
    hora_del_dia, total_eventos,
    total_eventos / sum(total_eventos) OVER (PARTITION BY barrio, segmento) AS hour_share
FROM segment_hours
WHERE hora_del_dia IS NOT NULL
QUALIFY place <= 3
