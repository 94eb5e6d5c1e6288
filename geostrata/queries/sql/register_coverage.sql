SELECT provincia, segmento, count(DISTINCT user_id) AS registered_users,
    count(DISTINCT user_id) FILTER (event_id IS NOT NULL) AS active_users,
    count(event_id) AS total_eventos, active_users / registered_users AS active_share
FROM app_users LEFT JOIN events USING (user_id)
GROUP BY provincia, segmento
