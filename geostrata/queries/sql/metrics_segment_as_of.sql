SELECT segment AS segmento, hora_del_dia, barrio, count(*) AS total_eventos
FROM (
    SELECT DISTINCT ON (event_id) hora_del_dia, barrio,
        if(line_no IS NULL, located.segmento, line.segmento) AS segment
    FROM located
    LEFT JOIN exported_users AS line ON line.user_id = located.user_id AND exported_at <= event_ts
    WHERE event_ts IS NOT NULL
    ORDER BY exported_at DESC, export_id DESC, line_no DESC
)
GROUP BY ALL
