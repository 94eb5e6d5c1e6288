SELECT user_id, visit_no, barrio, min(event_ts) AS arrived, max(event_ts) AS departed,
    epoch_us(max(event_ts) - min(event_ts)) / 1e6 AS dwell_seconds, count(*) AS n_events
FROM (
    SELECT *, count(*) FILTER (previous_barrio IS DISTINCT FROM barrio OR gap_seconds > 1800)
        OVER (PARTITION BY user_id ORDER BY event_ts, event_id) AS visit_no
    FROM barrio_steps
)
GROUP BY user_id, visit_no, barrio
