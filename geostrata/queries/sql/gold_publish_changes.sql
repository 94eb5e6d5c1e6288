WITH editions AS (
    SELECT is_new, user_id, barrio, comuna, segmento, rango_etario, event_ts::DATE AS fecha,
        hour(event_ts)::INT AS hora_del_dia, dayname(event_ts) AS dia_semana
    FROM (SELECT false AS is_new, user_id, event_ts, latitude, longitude FROM events
        UNION ALL SELECT true, user_id, event_ts, latitude, longitude FROM merged_events)
    JOIN barrio_at USING (latitude, longitude) LEFT JOIN app_users USING (user_id)
    WHERE barrio IS NOT NULL
),
gold AS (
    SELECT 'metrics_by_barrio' AS table_name, is_new, barrio, fecha, comuna,
        count(*) AS n, count(DISTINCT user_id) AS users
    FROM editions GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'metrics_by_segment_hour' AS table_name, is_new, barrio, segmento, hora_del_dia,
        count(*) AS n
    FROM editions GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'metrics_by_age_weekday' AS table_name, is_new, barrio, rango_etario, dia_semana,
        count(*) AS n
    FROM editions GROUP BY ALL
    UNION ALL BY NAME
    SELECT DISTINCT 'campaign_recommendations' AS table_name, is_new, barrio,
        segmento AS segmento_objetivo, hora_del_dia::TEXT AS franja_horaria
    FROM editions WHERE segmento = 'Premium' AND hora_del_dia NOT BETWEEN 6 AND 21
    UNION ALL BY NAME
    SELECT DISTINCT 'campaign_recommendations' AS table_name, is_new, barrio,
        rango_etario AS segmento_objetivo, dia_semana AS franja_horaria
    FROM editions WHERE rango_etario = 'Joven' AND isodow(fecha) >= 6
)
SELECT table_name, barrio, fecha, comuna, segmento, hora_del_dia, rango_etario, dia_semana,
    segmento_objetivo, franja_horaria,
    CASE WHEN count(*) = 2 THEN 'changed' WHEN bool_or(is_new) THEN 'added' ELSE 'removed' END
        AS outcome,
    max(n) FILTER (NOT is_new) AS old_eventos, max(n) FILTER (is_new) AS new_eventos,
    max(users) FILTER (NOT is_new) AS old_usuarios, max(users) FILTER (is_new) AS new_usuarios
FROM gold
GROUP BY ALL
HAVING count(*) = 1 OR old_eventos != new_eventos OR old_usuarios != new_usuarios
