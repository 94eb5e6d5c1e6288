WITH weeks AS (
    SELECT user_id, segmento, date_trunc('week', event_ts)::DATE AS week,
        min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM silver
    WHERE event_ts BETWEEN kafka_timestamp - INTERVAL 168 HOURS AND kafka_timestamp
)
SELECT cohort_week, segmento, ((week - cohort_week) // 7)::INT AS week_no,
    count(DISTINCT user_id) AS active_users, cohort_users,
    count(DISTINCT user_id) / cohort_users AS retention
FROM (
    SELECT *, count(DISTINCT user_id) OVER (PARTITION BY cohort_week, segmento) AS cohort_users
    FROM weeks
)
GROUP BY cohort_week, segmento, week, cohort_users
