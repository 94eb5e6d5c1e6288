SELECT *, total_eventos / max(total_eventos) OVER (PARTITION BY segmento, weekend) AS weight
FROM (
    SELECT segmento, isodow(event_ts) >= 6 AS weekend, hora_del_dia, count(*) AS total_eventos
    FROM silver WHERE event_ts IS NOT NULL GROUP BY ALL
)
