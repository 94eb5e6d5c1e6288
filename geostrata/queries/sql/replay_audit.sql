SELECT event_id, count(*) AS copies, count(DISTINCT kafka_timestamp) AS arrivals,
    count(DISTINCT (user_id, "timestamp", latitude, longitude, device_type, app_version))
        AS versions,
    min(kafka_timestamp) AS first_arrival, max(kafka_timestamp) AS last_arrival
FROM accepted
GROUP BY event_id
HAVING copies > 1
