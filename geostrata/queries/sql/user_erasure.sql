WITH landed AS (
    SELECT false AS is_after, * FROM checked
    UNION ALL SELECT true, * FROM checked ANTI JOIN erasure_requests USING (user_id)
),
rebuilt AS (
    SELECT is_after, event_ts, user_id, barrio, comuna
    FROM landed LEFT JOIN barrio_at USING (latitude, longitude)
    WHERE route = 'accepted'
    QUALIFY row_number() OVER (PARTITION BY is_after, event_id ORDER BY kafka_timestamp, user_id,
        "timestamp", latitude, longitude, device_type, app_version, event_ts) = 1
)
SELECT table_name, event_ts::DATE AS fecha, barrio, comuna,
    count(*) FILTER (NOT is_after) AS events_before, count(*) FILTER (is_after) AS events_after,
    count(DISTINCT user_id) FILTER (is_after) AS users_after
FROM (
    SELECT 'silver' AS table_name, * FROM rebuilt
    UNION ALL SELECT 'metrics_by_barrio', * FROM rebuilt WHERE barrio IS NOT NULL
    UNION ALL SELECT 'bronze', is_after, event_ts, user_id, NULL, NULL FROM landed
    UNION ALL SELECT route, is_after, event_ts, user_id, NULL, NULL FROM landed
        WHERE route != 'accepted'
)
GROUP BY ALL
