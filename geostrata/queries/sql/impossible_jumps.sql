SELECT event_id, user_id, previous_event_id, distance_m, gap_seconds,
    distance_m / nullif(gap_seconds, 0) AS speed_ms
FROM steps
WHERE distance_m > 1000 AND distance_m > 55 * gap_seconds
