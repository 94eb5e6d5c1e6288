SELECT user_id, count(*) AS total_eventos, min(event_ts) AS first_seen, max(event_ts) AS last_seen
FROM events ANTI JOIN app_users USING (user_id)
GROUP BY user_id
