WITH pings AS (
    SELECT DISTINCT user_id, event_id, event_ts FROM accepted
    WHERE event_ts BETWEEN kafka_timestamp - INTERVAL 24 HOURS AND kafka_timestamp
),
gaps AS (
    SELECT *, event_ts - lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) AS gap
    FROM pings
)
SELECT user_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS n_pings
FROM (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTES)
        OVER (PARTITION BY user_id ORDER BY event_ts) AS session_no
    FROM gaps
)
GROUP BY user_id, session_no
