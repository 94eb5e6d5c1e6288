SELECT event_id, user_id, event_ts, fecha, barrio, comuna, segmento
FROM located
WHERE fecha BETWEEN '2025-12-26' AND '2026-01-01'
