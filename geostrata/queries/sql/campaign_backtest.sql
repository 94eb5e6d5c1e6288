WITH slots AS (
    SELECT segmento_objetivo, count(*) FILTER (fecha < '2025-12-29') AS earlier,
        count(*) FILTER (fecha >= '2025-12-29') AS later
    FROM rule_matches WHERE fecha <= '2026-01-04'
    GROUP BY segmento_objetivo, barrio, franja_horaria
)
SELECT segmento_objetivo, min_events,
    count(*) FILTER (earlier >= min_events) AS recommendations,
    count(*) FILTER (earlier >= min_events AND later > 0) AS confirmed,
    coalesce(sum(later) FILTER (earlier >= min_events), 0)::BIGINT AS events_reached,
    sum(later)::BIGINT AS later_events
FROM slots, unnest([1, 3, 10, 30, 100, 1000, 10000]) AS thresholds(min_events)
GROUP BY ALL
